import random

import numpy as np
import pytest

from spark_filesets.llm import gru, queries
from spark_filesets.llm.language import (
    LanguageModel,
    identify_languages,
    language_spans,
    train_language_model,
)
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import as_dict, make_df

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"ab": ["ka", "lo", "mi"], "ba": ["ak", "ol", "im"]}


def generate_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, lang, 60), lang) for lang in ["ab"] * 60 + ["ba"] * 6]
    edge_cases = [
        (None, "xx"),
        ("123 ...", "yy"),
        ("words without a label", None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(
            make_df(spark, rows + edge_cases, "text string, lang string")
        ),
        steps=150,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGRU(
        *(array.astype(float) for array in gru.ByteGRU.random(3, 2, rng).parameters)
    )
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, (6, 5))
    windows[4:, 0] = gru.PAD

    def compute_loss():
        label_probs = np.take_along_axis(
            network.probabilities(windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        loss_before = compute_loss()
        parameter += perturbation
        assert gradient.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(1)
    mixed_text = (
        generate_text(rng, "ab", 2000) + " " + generate_text(rng, "ba", 300_000)
    )
    texts = [
        generate_text(rng, "ab", 20),
        generate_text(rng, "ba", 20),
        mixed_text,
        None,
        "",
        "12 + 3 — €",
    ]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, texts)), model, keep=["doc_id", "score"]
    )
    predictions = as_dict(predictions, "doc_id", "lang_pred", "score")
    assert model.languages == ("ab", "ba")
    assert [predictions[doc_id][0] for doc_id in range(6)] == [
        "ab",
        "ba",
        "ba",
        "und",
        "und",
        "und",
    ]
    assert (
        all(0.8 < predictions[doc_id][1] <= 1 for doc_id in range(3))
        and predictions[3][1] == 0
    )


def test_scores_match_byte_by_byte_reference(spark, model):
    def softsign(values):
        return values / (1 + np.abs(values))

    def run_gru(direction, content):
        state = np.zeros(network.recurrent.shape[2])
        for byte in content:
            input_proj = np.split(network.inputs[direction, :, byte], 3)
            hidden_proj = np.split(network.recurrent[direction] @ state, 3)
            update, reset = (
                (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    def predict_reference(content):
        probs = []
        for window in (
            content[start : start + 128] for start in range(0, len(content), 128)
        ):
            for byte, forward, backward in zip(
                window, run_gru(0, window), list(run_gru(1, window[::-1]))[::-1]
            ):
                exp_logits = np.exp(forward + backward + network.bias[:, 0])
                probs += [exp_logits / exp_logits.sum()] * (
                    chr(byte).isalpha() or byte >= 0x80
                )
        mean_probs = np.mean(probs, axis=0)
        return model.languages[mean_probs.argmax()], pytest.approx(
            mean_probs.max(), abs=1e-4
        )

    rng, network = random.Random(4), model.network
    texts = [
        f"{generate_text(rng, 'ab', rng.randrange(60))} 12, é {generate_text(rng, 'ba', rng.randrange(60))}"
        for _ in range(8)
    ]
    predictions = as_dict(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions == {
        doc_id: predict_reference(text.encode()) for doc_id, text in enumerate(texts)
    }


def test_ties_break_by_language_sort_order(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, gru.ByteGRU(*map(np.zeros_like, model.network.parameters))
    )
    assert identify_languages(
        documents(spark, ["akol"]), zero_weight_model
    ).collect() == [(0, "ab", 0.5)]


def test_duplicate_texts_score_equally_regardless_of_row_position(spark, model):
    text = generate_text(random.Random(2), "ab", 100)
    rows = (
        identify_languages(documents(spark, [text, "ol im ak", text, text], 2), model)
        .where("doc_id <> 1")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 3)


def test_language_spans_label_every_byte(spark, model):
    rng = random.Random(3)
    first = generate_text(rng, "ab", 80)
    second = generate_text(rng, "ba", 80)
    spans = (
        language_spans(documents(spark, [f"{first} {second}", "", None]), model)
        .orderBy("first_byte")
        .collect()
    )
    labels = np.repeat(
        [span.lang_pred for span in spans], [span.n_bytes for span in spans]
    )
    assert np.mean(labels == ["ab"] * len(first) + ["ba"] * (len(second) + 1)) > 0.95


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = train_language_model(
        make_df(spark, [], "text string, lang string")
    )
    assert identify_languages(
        documents(spark, ["kalo"]), untrained_model
    ).collect() == [(0, "und", 0.0)]
    assert language_spans(documents(spark, ["kalo"]), untrained_model).isEmpty()
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    predictions = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    n_docs, accuracy = (
        predictions.where("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert n_docs > 250 and accuracy >= 0.98


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_tables, tmp_path):
    data_dir = str(sample_tables / "sf0.001")
    mislabelled = queries.read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        queries.document_languages(spark, directory)
        for directory in (data_dir, str(tmp_path))
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
