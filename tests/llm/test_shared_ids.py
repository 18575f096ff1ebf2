"""Test that distinct rows with the same ID deduplicate to the same row across operators and runs."""

from spark_filesets.llm import mixing
from spark_filesets.llm.documents import deduplicate_by_id
from spark_filesets.llm.near_duplicates import drop_near_duplicates
from spark_filesets.llm.vectors import select_valid_vectors
from tests.llm.corpus import DOCS_SCHEMA, VECTORS_SCHEMA, with_clashing_columns
from tests.support import as_dict, make_df


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [({"n": n}, n % 3 or None, f"text {n}") for n in range(60)] + [({}, 9, None)]
    input_dfs = [
        make_df(spark, ordered_rows, f"tags map<string, int>, {DOCS_SCHEMA}")
        for ordered_rows in (rows, rows[::-1])
    ]
    forward_result, reversed_result = (
        deduplicate_by_id(with_clashing_columns(docs)).orderBy("doc_id").collect()
        for docs in input_dfs
    )
    assert forward_result == reversed_result and [
        row.doc_id for row in forward_result
    ] == [1, 2, 9]
    assert all(row[:3] in rows for row in forward_result)


def test_keeps_one_document_per_duplicate_group(spark):
    docs = make_df(
        spark,
        [(1, "first text"), (5, "first text"), (5, "second text"), (7, "second text")],
        DOCS_SCHEMA,
    )
    assert sorted(row.text for row in drop_near_duplicates(docs).collect()) == [
        "first text",
        "second text",
    ]


def test_document_size_uses_deduplicated_row(spark):
    docs = make_df(
        spark,
        [(1, "word " * n, "source") for n in range(1, 9)],
        f"{DOCS_SCHEMA}, source string",
    )
    text = as_dict(deduplicate_by_id(docs), "doc_id", "text")[1]
    assert mixing.document_sizes(docs).collect() == [(1, "source", len(text.split()))]


def test_selects_one_vector_per_id(spark):
    vectors = make_df(spark, [(n % 2, [n, 1]) for n in range(10)], VECTORS_SCHEMA)
    assert sorted(row.id for row in select_valid_vectors(vectors).collect()) == [0, 1]
