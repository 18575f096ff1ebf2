"""Test each stage in isolation on edge-case rows that an upstream stage would normally remove."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from spark_filesets.llm.queries import SEQUENCE_TOKENS, read_table
from tests.llm.corpus import with_clashing_columns, words
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Fake secret, for testing only.
SECRET = "Zq8vN3kLw7Rt5YxB2mHc"
SHORT_TEXT = "the same few words stand in several rows"
LONG_TEXT = " ".join(words(random.Random(0), 50_000)) + f" token = {SECRET}"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, f"token = {SECRET}", "en", "a", 28),
    (-1, None, "en", "a", None),
    (-2, "", None, None, 0),
    (-3, SHORT_TEXT, "en", "a", len(SHORT_TEXT)),
    (-3, SHORT_TEXT, "en", "a", len(SHORT_TEXT)),
    (-4, SHORT_TEXT, None, None, None),
    (-5, LONG_TEXT, "en", "b", len(LONG_TEXT)),
]


@pytest.fixture
def odd(spark):
    return with_clashing_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


@pytest.fixture
def run(spark, sample_tables):
    def run_stage(stage, docs):
        result_df = stage(spark, docs, str(sample_tables / "sf0.001"))
        assert stage is corpus_pipeline.pack or result_df.dtypes == docs.dtypes
        return result_df.collect()

    return run_stage


def test_quality_filter_depends_only_on_text(spark, sample_tables, run, odd):
    sample_df = with_clashing_columns(
        read_table(spark, str(sample_tables / "sf0.001"), "documents")
    )
    null_id_df = with_clashing_columns(
        make_df(
            spark, [(None, row.text) for row in sample_df.collect()], DOCUMENTS_SCHEMA
        )
    )
    filtered = run(corpus_pipeline.keep_good, odd.union(sample_df).union(null_id_df))
    input_counts = Counter(row[1] for row in EDGE_CASE_ROWS + 2 * sample_df.collect())
    assert len(filtered) > sample_df.count() and all(
        n == input_counts[text]
        for text, n in Counter(row.text for row in filtered).items()
    )


def test_deduplication_keeps_min_id_and_all_null_or_empty_texts(run, odd):
    assert sorted(row.doc_id for row in run(corpus_pipeline.keep_distinct, odd)) == [
        -5,
        -4,
        -2,
        -1,
    ]


def test_masking_preserves_rows_and_masks_secret_at_end_of_long_text(run, odd):
    masked = run(corpus_pipeline.mask_secrets, odd)
    expected = [
        (doc_id, text and text.replace(SECRET, "[SECRET]"))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(row[:2] for row in masked) == Counter(expected)
    assert all(
        row.n_chars == len(row.text) for row in masked if row.n_chars is not None
    )


def test_masking_ignores_numbers_and_code(spark, run):
    texts = ["pi is 3.14159265358979323846", "token = tokenizer.next_token()"]
    masked = run(
        corpus_pipeline.mask_secrets, make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    )
    assert sorted(row.text for row in masked) == texts


def test_mixing_samples_non_empty_documents_with_ids_at_most_twice(run, odd):
    mixed = run(corpus_pipeline.mix_sources, odd)
    assert Counter(row.doc_id for row in mixed) == {-3: 2, -4: 2, -5: 1}
    assert {row[:5] for row in mixed} <= set(EDGE_CASE_ROWS)


def test_every_row_is_packed_without_gaps(run, odd):
    chunks = run(corpus_pipeline.pack, odd)
    sequence_lengths = Counter()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [row.length for row in chunks if row.doc_id in (-1, -2)] == [1, 1]
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == SEQUENCE_TOKENS
