import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spark_filesets.llm.packing import assemble_sequences
from spark_filesets.llm.queries import read_table
from spark_filesets.llm.tokens import TOKEN_ID
from spark_filesets.workspace import scratch_table

# Fake secret, for testing only.
SECRET = "Zq8vN3kLw7Rt5YxB2mHc"


def test_pipeline_stages_end_to_end(spark, sample_tables, tmp_path, tokenizer):
    docs, labels = (
        pq.read_table(sample_tables / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = docs.to_pandas().merge(labels.to_pandas())
    duplicate_text, base_text = labelled[
        (labelled.quality == 1) & (labelled.n_chars > 3000)
    ].text[:2]
    reversed_text = " ".join(reversed(base_text.split(" ")))
    injected_texts = {
        5000: duplicate_text,
        5001: f"{duplicate_text} One more.",
        5002: f"{reversed_text} token = {SECRET}",
        5003: None,
    }
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()]
        * 2,
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, injected_docs]), tmp_path / "documents.parquet"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    results = {}
    df = read_table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == docs.column_names
        df = scratch_table(stage(spark, df, str(tmp_path)))
        results[name] = df.toPandas()
    filtered, deduplicated, masked, mixed, packed = results.values()

    retention_rate = (
        labelled.doc_id.isin(filtered.doc_id).groupby(labelled.quality).mean()
    )
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.05
    assert {5000, 5001} <= set(filtered.doc_id) - set(deduplicated.doc_id)
    assert deduplicated.doc_id.is_unique and deduplicated.text.dropna().is_unique
    assert sorted(masked.doc_id) == sorted(deduplicated.doc_id)
    assert (
        deduplicated.text.str.contains(SECRET).any()
        and not masked.text.str.contains(SECRET).any()
    )
    n_words = [pdf.text.str.split().str.len().sum() for pdf in (masked, mixed)]
    assert (
        abs(n_words[1] / n_words[0] - 1.5) < 0.01
        and mixed.doc_id.value_counts().max() == 2
    )
    assert sorted(packed[packed.piece == 0].doc_id) == sorted(mixed.doc_id)
    assert packed.groupby("sequence_id").length.sum().max() <= 1024

    token_ids_by_doc = (
        packed.drop_duplicates(["doc_id", "piece"])
        .sort_values("piece")
        .groupby("doc_id")
        .ids.agg(b"".join)
    )
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(ids, TOKEN_ID)[:-1], False)
        for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == dict(zip(mixed.doc_id, mixed.text))
    sequences = assemble_sequences(df).toPandas()
    assert sequences.ids.map(len).sum() == TOKEN_ID.itemsize * packed.length.sum()


def test_empty_input_produces_no_sequences(spark, empty_dir):
    assert corpus_pipeline.run(spark, str(empty_dir)).isEmpty()
