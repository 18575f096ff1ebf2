import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spark_filesets.llm.batches import map_batches, map_texts
from spark_filesets.llm.words import count_words, hash_words, shingle_sets, split_words
from tests.support import as_dict

TEXTS = st.lists(st.text("abAÉé\0 \t\n\v\x1c ", max_size=30), min_size=1, max_size=6)


@given(TEXTS)
def test_batched_words_and_shingles_match_per_text_reference(texts):
    array = pa.array(["skipped", *texts])[1:]
    expected_words = [text.encode().lower().split() for text in texts]
    assert split_words(array).values.to_pylist() == [
        word for words in expected_words for word in words
    ]
    assert count_words(array).tolist() == list(map(len, expected_words))
    expected_shingles = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in expected_words
    ]
    actual_shingles = shingle_sets(hash_words(split_words(array)), 3)
    assert actual_shingles.sizes.tolist() == list(map(len, expected_shingles))
    assert len(set(actual_shingles.values)) == len(set().union(*expected_shingles))


def test_map_texts_converts_null_and_malformed_text_to_valid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, string(X'61FF')) AS t(doc_id, text)"
    )
    result_df = map_texts(docs, lambda texts: [texts], "seen string")
    assert as_dict(result_df, "doc_id", "seen") == {1: "", 2: "a�"}


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = map_batches(
        texts, lambda batches: ([[batch.nbytes]] for batch in batches), "n_bytes bigint"
    ).collect()
    assert max(row.n_bytes for row in batch_sizes) < 5 << 20
