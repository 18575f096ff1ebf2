import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spark_filesets.llm import quality, queries
from spark_filesets.llm.ngrams import N_MEASURES
from spark_filesets.llm.pu_risk import negative_class_loss, minimise_risk
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import as_dict

VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in "a be con de inter of pre the".split()
    for suffix in ["", *"bcdfglmnprst"]
]


def generate_text(rng, is_good):
    """Generate clean text, or text corrupted by repetition, uppercasing or symbol noise."""
    words = rng.choices(VOCABULARY, k=rng.randint(30, 150))
    if is_good:
        return " ".join(word + "." * (rng.random() < 0.1) for word in words)
    return rng.choice(
        [" ".join(words[:3] * 30), " ".join(words).upper(), " $$ ".join(words)]
    )


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, prior):
    rng = random.Random(0)
    labels = [doc_id < 2000 * prior for doc_id in range(2000)]
    features = quality.text_features(
        documents(spark, [generate_text(rng, is_good) for is_good in labels])
    )
    model = quality.train_quality_model(
        features, features.where("doc_id < 500"), max_rows=1500
    )
    scores = as_dict(quality.score_quality(features, model), "doc_id", "score")
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == labels[doc_id] for doc_id in range(500, 2000)]
        )
        >= 0.98
    )


def test_max_rows_does_not_limit_unlabelled_rows(spark):
    rng = random.Random(2)
    features = quality.text_features(
        documents(spark, [generate_text(rng, doc_id < 950) for doc_id in range(1000)])
    )
    positive_df = features.where("doc_id < 100")
    capped_model, full_model = (
        quality.train_quality_model(features, positive_df, max_rows=max_rows)
        for max_rows in (100, 1000)
    )
    assert capped_model.weights == pytest.approx(
        full_model.weights
    ) and capped_model.prior == pytest.approx(full_model.prior)


def test_surface_features_match_reference(spark):
    def compute_expected_features(text):
        content = text.encode()
        words = text.encode().lower().split()
        char_classes = (
            rb"[A-Z]",
            rb"[0-9]",
            rb"[ \t]",
            rb"[\r\n]",
            rb"[.,;:]",
            rb"[!?]",
            rb"[\"'()-]",
        )
        byte_counts = [
            len(re.findall(pattern, content))
            for pattern in (*char_classes, rb"[#$%&*+/<=>@\[\\\]^_`{|}~]")
        ]
        length_ranges = [(0, 3), (6, 10), (11, len(content)), (21, len(content))]
        word_counts = [
            sum(low <= len(word) <= high for word in words)
            for low, high in length_ranges
        ]
        word_counts.append(
            sum(word == next_word for word, next_word in itertools.pairwise(words))
        )
        for width in (1, 2, 5):
            ngrams = [
                tuple(words[start : start + width])
                for start in range(len(words) - width + 1)
            ]
            word_counts.append(len(ngrams) - len(set(ngrams)))
        ratios = [n / (len(content) + 40) for n in byte_counts] + [
            n / (len(words) + 8) for n in word_counts
        ]
        return pytest.approx([*ratios, math.log1p(len(words))])

    rng = random.Random(4)
    texts = [
        "",
        "Go go GO!\r\n(é) 42 " + "x" * 21,
        *(generate_text(rng, i % 2) for i in range(20)),
    ]
    features_by_doc = as_dict(
        quality.text_features(documents(spark, texts)), "doc_id", "features"
    )
    assert [
        features_by_doc[doc_id][:-N_MEASURES] for doc_id in range(len(texts))
    ] == list(map(compute_expected_features, texts))


def test_rejects_unlabelled_gibberish_and_scrambled_text(spark):
    # Use a synthetic language in which each word has only a few successors, plus two corrupted variants.
    rng = random.Random(5)
    successors = {word: rng.sample(VOCABULARY, 4) for word in VOCABULARY}

    def generate_markov_text(kind):
        random_walk = itertools.accumulate(
            range(120), lambda word, _: rng.choice(successors[word]), initial="the"
        )
        words = (
            rng.sample(list(random_walk), 121) if kind == "scrambled" else random_walk
        )
        text = " ".join(words)
        return (
            re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrst"), text)
            if kind == "gibberish"
            else text
        )

    kinds = ["good"] * 1700 + ["gibberish", "scrambled"] * 150
    features = quality.text_features(
        documents(spark, list(map(generate_markov_text, kinds)))
    )
    model = quality.train_quality_model(features, features.where("doc_id < 500"))
    scores = as_dict(quality.score_quality(features, model), "doc_id", "score")
    pass_counts = Counter(
        kinds[doc_id] for doc_id, score in scores.items() if score >= 0.7
    )
    assert (
        pass_counts["good"] >= 1680
        and pass_counts["gibberish"] + pass_counts["scrambled"] <= 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_corpus_loss_is_mean_over_all_rows(spark):
    rng = random.Random(3)
    features = quality.text_features(
        documents(spark, [generate_text(rng, doc_id < 250) for doc_id in range(300)])
    )
    feature_matrix = np.array(
        [row.features for row in features.orderBy("doc_id").collect()]
    )
    weights = np.linspace(-1, 1, 2 * quality.N_FEATURES + 1)
    model = quality.QualityModel(
        np.median(feature_matrix[:250], axis=0),
        feature_matrix[:250].std(axis=0) + 1e-3,
        weights,
        1.0,
    )
    candidates = np.array([weights, -weights])
    delta = 0.01 * np.cos(np.arange(len(weights)))
    for candidate, loss in zip(
        candidates,
        quality.corpus_loss(features, len(feature_matrix), model, candidates),
        strict=True,
    ):
        assert loss.value == pytest.approx(
            np.logaddexp(0, model.design(feature_matrix) @ candidate).mean()
        )
        assert loss.after(delta) == pytest.approx(
            np.logaddexp(0, model.design(feature_matrix) @ (candidate + delta)).mean()
        )


@pytest.mark.parametrize("prior", [0.4, 0.7, 0.9])
def test_minimise_risk_matches_grid_search_within_12_passes(prior):
    rng = np.random.default_rng(0)
    corpus = np.column_stack(
        [rng.normal(size=600) + 3 * (np.arange(600) >= 420), np.ones(600)]
    )
    positive = np.column_stack([rng.normal(size=400), np.ones(400)])

    def compute_risk(weights):
        negative_risk = (
            np.logaddexp(0, corpus @ weights).mean()
            - prior * np.logaddexp(0, positive @ weights).mean()
        )
        return (
            prior * np.logaddexp(0, -positive @ weights).mean()
            + max(negative_risk, 0)
            + 0.0025 * weights[0] ** 2
        )

    fitted_weights = minimise_risk(
        positive,
        lambda candidates: [
            negative_class_loss(corpus, weights, 600) for weights in candidates
        ],
        prior,
        12,
    )
    assert compute_risk(fitted_weights) <= 1.02 * min(
        map(
            compute_risk,
            itertools.product(np.arange(-6, 0, 0.1), np.arange(-2, 9, 0.1)),
        )
    )


def test_quality_threshold_is_inclusive(spark):
    docs = documents(spark, ["at", "below"])
    scores = quality.text_features(docs).selectExpr(
        "text_hash", "0.7D - doc_id * 1e-9 AS score"
    )
    assert quality.drop_low_quality(docs, scores, queries.MIN_QUALITY).collect() == [
        (0, "at")
    ]


def test_scoring_handles_edge_cases_and_uses_full_text(spark):
    rng = random.Random(1)
    trailing_spam_text = generate_text(rng, True) + " SPAM $$" * 200_000
    texts = [generate_text(rng, doc_id < 300) for doc_id in range(400)] + [
        None,
        "",
        trailing_spam_text,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    features = quality.text_features(docs.union(docs))
    model = quality.train_quality_model(features, features.where("doc_id < 150"))
    scored_df = quality.score_quality(features, model)
    scores = as_dict(
        scored_df.selectExpr("doc_id", "round(score, 9) AS score").distinct(),
        "doc_id",
        "score",
    )
    assert (
        scored_df.count() == 806
        and 0 <= scores[400] == scores[401] <= 1
        and scores[402] < 0.1
    )
    filtered_df = quality.drop_low_quality(docs, scored_df, 0.7)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.7 for score in scores.values()
    )


def test_nothing_is_rejected_without_positive_examples(spark):
    features = quality.text_features(documents(spark, ["$$$", None]))
    model = quality.train_quality_model(features, features.where("false"))
    assert as_dict(quality.score_quality(features, model), "doc_id", "score") == {
        0: 1.0,
        1: 1.0,
    }


def test_classifies_held_out_sample_documents(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    predictions_df = queries.document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = as_dict(
        predictions_df.where("held_out").groupBy("quality").avg("predicted"),
        "quality",
        "avg(predicted)",
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.03


def test_held_out_labels_do_not_affect_scores(spark, sample_tables, tmp_path):
    data_dir = str(sample_tables / "sf0.001")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    for table, column_expr in (("labels", flipped_label_expr), ("documents", "text")):
        queries.read_table(spark, data_dir, table).selectExpr(
            "doc_id", column_expr
        ).write.save(f"{tmp_path}/{table}.parquet")
    baseline_df, flipped_df = (
        queries.document_quality(spark, input_dir)
        for input_dir in (data_dir, str(tmp_path))
    )
    assert as_dict(flipped_df, "doc_id", "score") == pytest.approx(
        as_dict(baseline_df, "doc_id", "score")
    )
