"""A bidirectional GRU that labels every byte in a window of text.

Gates and candidate states use the softsign activation, ``x / (1 + |x|)``, at a fifth of the cost of ``tanh``. Arrays
are laid out as (step, direction, unit, window), so one time step in both directions over many windows is a single
matrix multiplication followed by operations on contiguous memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spark_filesets.llm.descent import Adam

# Padding token that fills a window after its text ends. Its embedding is zero, so a zero hidden state stays zero.
PAD = 256


@dataclass
class ByteGRU:
    inputs: (
        np.ndarray
    )  # (direction, 3 * unit, token): byte embeddings for the update gate, reset gate and candidate
    recurrent: np.ndarray  # (direction, 3 * unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(cls, units: int, n_labels: int, rng: np.random.Generator) -> ByteGRU:
        inputs = rng.normal(0, 0.3, (2, 3 * units, PAD + 1))
        inputs[:, :units] -= np.linspace(0, 3, units)[:, None]
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(0, units**-0.5, (2, 3 * units, units))
        outputs = rng.normal(0, units**-0.5, (2, n_labels, units))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(
        self, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return label probabilities of shape (step, label, window) for tokens of shape (step, window).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        units = self.recurrent.shape[2]
        state = np.zeros((2, units, windows.shape[1]), self.bias.dtype)
        input_proj = np.empty((2, 3 * units, windows.shape[1]), state.dtype)
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for step in range(len(windows)):
            self.inputs[0].take(windows[step], axis=1, out=input_proj[0], mode="wrap")
            self.inputs[1].take(
                windows[-1 - step], axis=1, out=input_proj[1], mode="wrap"
            )
            hidden_proj = self.recurrent @ state
            unscaled_gates = _softsign(
                input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units]
            )
            gates = 0.5 * unscaled_gates
            gates += 0.5
            candidate = _softsign(
                input_proj[:, 2 * units :]
                + gates[:, units:] * hidden_proj[:, 2 * units :]
            )
            prev_state = state
            state = state + gates[:, :units] * (candidate - state)
            np.matmul(self.outputs, state, out=logits[step])
            if cache is not None:
                cache.append(
                    (
                        prev_state,
                        hidden_proj[:, 2 * units :],
                        unscaled_gates,
                        gates,
                        candidate,
                        state,
                    )
                )
        scores = logits[:, 0] + logits[::-1, 1] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time, ignoring padding."""
        units, cache = self.recurrent.shape[2], []
        errors = self.probabilities(windows, cache) - (
            labels[:, None] == np.arange(len(self.bias))[:, None]
        )
        errors *= (windows != PAD)[:, None] / np.count_nonzero(windows != PAD)
        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_input_proj = np.empty((2, 3 * units, *windows.shape), errors.dtype)
        d_state = 0
        for step in reversed(range(len(windows))):
            prev_state, hidden_proj, unscaled_gates, gates, candidate, state = cache[
                step
            ]
            update, reset = gates[:, :units], gates[:, units:]
            d_outputs += d_logits[step] @ state.swapaxes(1, 2)
            d_state = d_state + self.outputs.swapaxes(1, 2) @ d_logits[step]
            d_candidate = d_state * update * _softsign_slope(candidate)
            d_gates = np.concatenate(
                [d_state * (candidate - prev_state), d_candidate * hidden_proj], axis=1
            )
            d_gates *= 0.5 * _softsign_slope(unscaled_gates)
            d_input_proj[:, :, step] = np.concatenate([d_gates, d_candidate], axis=1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
            d_recurrent += d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update) + self.recurrent.swapaxes(1, 2) @ d_hidden_proj
            )
        d_inputs = np.zeros_like(self.inputs)
        for direction, tokens in enumerate((windows.ravel(), windows[::-1].ravel())):
            d_inputs[direction] = [
                np.bincount(tokens, row.ravel(), PAD + 1)
                for row in d_input_proj[direction]
            ]
        d_inputs[:, :, PAD] = 0
        return [d_inputs, d_recurrent, d_outputs, errors.sum(axis=(0, 2))[:, None]]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 128,
    seed: int = 0,
) -> ByteGRU:
    """Train a network on tokens of shape (step, window) with one label per window, using class-balanced sampling.

    Each batch is augmented by truncating some windows and splicing others together, so the network also sees
    very short texts and label transitions.
    """
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = ByteGRU.random(units, len(label_counts), rng)
    optimiser = Adam(network.parameters, rate=0.08, steps=steps)
    positions = np.arange(len(windows))[:, None]
    for prefix_indices, suffix_indices in rng.choice(
        len(labels),
        (steps, 2, batch_size),
        p=1 / (len(label_counts) * label_counts[labels]),
    ):
        augment_draw = rng.random(batch_size)
        past_cutoff = positions >= rng.integers(2, len(windows), batch_size)
        window_indices = np.where(
            past_cutoff & (augment_draw < 0.2), suffix_indices, prefix_indices
        )
        tokens = np.where(
            past_cutoff & (augment_draw > 0.8), PAD, windows[positions, window_indices]
        ).astype(np.intp)
        optimiser.step(network.gradients(tokens, labels[window_indices]))
    return network


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign to ``values`` in place."""
    divisors = np.abs(values)
    divisors += 1
    values /= divisors
    return values


def _softsign_slope(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))
