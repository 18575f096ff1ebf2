"""Non-negative risk minimisation for a linear positive-unlabelled (PU) classifier.

The risk is the loss on the positive class (good text) plus the estimated loss on the negative class (bad text), with
the latter clamped at zero. The second term is a sum over the whole corpus, so the solver uses Newton's method, which
needs few iterations. Each corpus pass evaluates the loss, gradient and Hessian at several step sizes along the last
Newton direction, and the next iteration starts from the best candidate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_STEP_SIZES = (2, 1, 0.4, 0.1)
_WEIGHT_DECAY = 0.1
_TOLERANCE = 1e-3
_BISECTION_STEPS = 30


@dataclass(frozen=True)
class QuadraticApproximation:
    """A second-order Taylor expansion around a weight vector.

    ``terms`` is the block matrix ``[[2 * value, gradient.T], [gradient, hessian]]``.
    """

    terms: np.ndarray

    @classmethod
    def of(
        cls, value: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> QuadraticApproximation:
        return cls(np.block([[2 * value, gradient], [gradient[:, None], hessian]]))

    @property
    def value(self) -> float:
        return self.terms[0, 0] / 2

    def plus(
        self, factor: float, other: QuadraticApproximation
    ) -> QuadraticApproximation:
        return QuadraticApproximation(self.terms + factor * other.terms)

    def convex(self) -> QuadraticApproximation:
        """Return a convex approximation by clipping the Hessian's negative eigenvalues to zero."""
        eigvals, eigvecs = np.linalg.eigh(self.terms[1:, 1:])
        return QuadraticApproximation.of(
            self.value, self.terms[0, 1:], eigvecs * np.maximum(eigvals, 0) @ eigvecs.T
        )

    def after(self, step: np.ndarray) -> float:
        augmented_step = np.append(1, step)
        return augmented_step @ self.terms @ augmented_step / 2

    def best_step(self) -> np.ndarray:
        return -np.linalg.lstsq(self.terms[1:, 1:], self.terms[0, 1:])[0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def negative_class_loss(
    design: np.ndarray, weights: np.ndarray, n_rows: int
) -> QuadraticApproximation:
    """Return a batch's contribution to the mean logistic loss when all ``n_rows`` rows are labelled negative."""
    logits = design @ weights
    probs = sigmoid(logits)
    hessian = design.T * (probs * (1 - probs)) @ design
    return QuadraticApproximation.of(
        np.logaddexp(0, logits).sum() / n_rows,
        probs @ design / n_rows,
        hessian / n_rows,
    )


def minimise_risk(
    positives: np.ndarray,
    corpus_loss: Callable[[np.ndarray], list[QuadraticApproximation]],
    prior: float | None,
    max_passes: int,
) -> np.ndarray:
    """Fit weights that minimise the risk, given the design matrix ``positives``, whose last column is the intercept.

    ``corpus_loss`` evaluates :func:`negative_class_loss` over the corpus for several weight vectors at once. Without a
    ``prior``, the whole corpus is treated as negative and the model is only suitable for ranking.
    """
    n_positives, n_weights = positives.shape
    decay = np.append(np.full(n_weights - 1, _WEIGHT_DECAY / np.sqrt(n_positives)), 0)

    def compute_losses(
        weights: np.ndarray, unlabelled_loss: QuadraticApproximation
    ) -> tuple[QuadraticApproximation, QuadraticApproximation]:
        l2_penalty = QuadraticApproximation.of(
            decay @ weights**2 / 2, decay * weights, np.diag(decay)
        )
        pos_loss = l2_penalty.plus(
            prior or 1, negative_class_loss(-positives, weights, n_positives)
        )
        return pos_loss, unlabelled_loss.plus(
            -(prior or 0), negative_class_loss(positives, weights, n_positives)
        )

    weights, best_risk, trial_weights = (
        np.zeros(n_weights),
        np.inf,
        np.zeros((1, n_weights)),
    )
    for _ in range(max_passes):
        losses = list(map(compute_losses, trial_weights, corpus_loss(trial_weights)))
        risks = [
            pos_loss.value + max(neg_loss.value, 0) for pos_loss, neg_loss in losses
        ]
        best_idx = np.argmin(risks)
        if risks[best_idx] > (1 - _TOLERANCE) * best_risk:
            return trial_weights[best_idx] if risks[best_idx] < best_risk else weights
        weights, best_risk = trial_weights[best_idx], risks[best_idx]
        trial_weights = weights + np.outer(_STEP_SIZES, _newton_step(*losses[best_idx]))
    return weights


def _newton_step(
    pos_loss: QuadraticApproximation, neg_loss: QuadraticApproximation
) -> np.ndarray:
    """Compute the Newton step for ``pos_loss + multiplier * neg_loss``.

    Bisection finds the smallest multiplier, capped at 1, that brings the predicted negative-class loss down to zero.
    """
    neg_loss, low, high = neg_loss.convex(), 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        multiplier = (low + high) / 2
        if neg_loss.after(pos_loss.plus(multiplier, neg_loss).best_step()) > 0:
            low = multiplier
        else:
            high = multiplier
    return pos_loss.plus(high, neg_loss).best_step()
