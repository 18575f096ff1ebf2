"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return the ``documents`` columns and pass through any extra
columns, regardless of name. No stage truncates text, and empty input always produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spark_filesets.llm import credentials, mixing, packing, quality, queries
from spark_filesets.llm.near_duplicates import drop_near_duplicates
from spark_filesets.workspace import scratch_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the trusted documents.

    Scores depend only on the text, so identical texts and duplicate rows get the same result, with or without an id.
    Null text is scored as empty, and the threshold is inclusive. If no document is trusted, all rows are kept.
    """
    features = quality.text_features(docs)
    model = queries.train_standard_quality_model(
        features, queries.read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(
        docs, quality.score_quality(features, model), queries.MIN_QUALITY
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group.

    Null and blank texts are never treated as duplicates. Rows with a null id are dropped, and when rows share an id,
    one is chosen deterministically.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely single-owner secrets, ignoring widely copied examples, placeholders, plain numbers and code.

    All rows are kept, including duplicates and rows with a null id, and ``n_chars`` is updated for redacted text.
    Null and empty texts are unchanged. A null source counts as a separate owner, and overlapping secrets share one
    mask.
    """
    return credentials.redact(
        docs, credentials.find_secrets(docs).where(col("verdict") == credentials.LIVE)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target. Repeats keep their ``doc_id``.

    A null source counts as a separate source. Rows with a null id or no words are never selected, and rows that share
    an id count as one document. When documents fit a source's remaining target equally well, the lowest id is chosen.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(sizes, queries.standard_targets(sizes))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including repeats, a position in a training sequence.

    Null or empty text produces only the end token, and rows with a null id are packed normally. Chunks of equal
    length are ordered by a hash of id, chunk number and tokens. ``doc_id`` is the only input column returned. Each
    chunk includes its token ``ids``, which :func:`~spark_filesets.llm.packing.assemble_sequences` concatenates.
    """
    return packing.pack_tokens(
        queries.standard_token_chunks(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result as Parquet in the shared workspace."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
