import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spark_filesets import FilesetError
from spark_filesets.llm.packing import BestFit, assemble_sequences, pack_sequences
from spark_filesets.llm.tokens import TOKEN_ID, Encoder, tokenize_into_chunks
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *"ab Z9.,!'\n\t\r\0éß\u0085  　日😀",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_gapless(packed, capacity):
    rows = packed.fillna({"length": 0}).sort_values(["sequence_id", "offset", "length"])
    assert (
        rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset
    ).all()
    assert (rows.offset + rows.length).max() <= capacity


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example([" ".join(f"a{chr(code)}b" for code in range(0x300))])
def test_encoding_distinct_words_matches_full_text_tokenization(
    encoder_and_tokenizer, texts
):
    encoder, tokenizer = encoder_and_tokenizer
    actual = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in np.split(actual.values, actual.offsets[1:-1])
    ] == expected


@given(st.lists(st.integers(0, 20), max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    packer, bin_loads = BestFit(20), {}
    for length in lengths:
        bin_id, offset = packer.place(length)
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max((n for n in bin_loads.values() if n + length <= 20), default=0)
        )
        bin_loads[bin_id] = offset + length


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", "short", "short", " a" * 31, " a" * 32, "Größe 日本語 " * 3000]
    docs = with_clashing_columns(documents(spark, texts))
    packed = pack_sequences(
        tokenize_into_chunks(docs, "byte_bpe_50k.json", 32, end_id=2),
        32,
        group_rows=200,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID)
        for row in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 32
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tree_merge_combines_underfilled_bins_across_groups(spark):
    rng = random.Random(0)
    chunks = make_df(
        spark,
        [(doc_id, 0, rng.randint(1, 30)) for doc_id in range(3000)],
        PIECES_SCHEMA,
    )
    packed = pack_sequences(chunks, 1000, group_rows=30).toPandas()
    assert_gapless(packed, 1000)
    assert sorted(packed.doc_id) == list(range(3000))
    assert packed.sequence_id.nunique() <= 1.15 * packed.length.sum() / 1000
    rerun = pack_sequences(chunks.repartition(5), 1000, group_rows=30).toPandas()
    assert sorted(map(tuple, rerun.values)) == sorted(map(tuple, packed.values))


def test_tree_merge_terminates_when_no_bins_can_merge(spark):
    packed = pack_sequences(
        make_df(spark, [(doc_id, 0, 6) for doc_id in range(500)], PIECES_SCHEMA),
        10,
        group_rows=20,
    )
    assert packed.select("sequence_id").distinct().count() == 500


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_keys_are_spread_across_sequences_deterministically(spark):
    rows = [(doc_id, 0, 10, copy) for doc_id in range(1000) for copy in range(2)]
    chunks = make_df(
        spark,
        rows + [(-1, 0, 10, copy % 3) for copy in range(1000)],
        f"{PIECES_SCHEMA}, copy int",
    )
    packed = pack_sequences(chunks, 100, group_rows=300).toPandas()
    assert_gapless(packed, 100)
    assert (
        len(packed) == 3000
        and packed[packed.doc_id >= 0].duplicated(["doc_id", "sequence_id"]).sum() < 20
    )
    assert packed[packed.doc_id == -1].sequence_id.nunique() > 280
    rerun = pack_sequences(chunks.repartition(5), 100, group_rows=300).toPandas()
    assert sorted(map(tuple, rerun.values)) == sorted(map(tuple, packed.values))


def test_handles_edge_cases_and_rejects_oversized_chunks(spark):
    rows = [(1, 0, 5)] * 4 + [(None, None, 10), (2, 0, None), (3, 0, 0)]
    chunks = with_clashing_columns(make_df(spark, rows, PIECES_SCHEMA))
    packed = pack_sequences(chunks, 10).toPandas()
    assert_gapless(packed, 10)
    assert (len(packed), packed.sequence_id.nunique(), set(packed["group"])) == (
        7,
        3,
        {"clash"},
    )
    assert pack_sequences(
        tokenize_into_chunks(documents(spark, []), "byte_bpe_50k.json", 8, 2), 8
    ).isEmpty()
    with pytest.raises(FilesetError, match="1 pieces"):
        pack_sequences(chunks, 9)
