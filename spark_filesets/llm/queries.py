"""Predefined jobs over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from spark_filesets.llm import (
    credentials,
    filter_audit,
    language,
    main_text,
    mixing,
    personal_data,
    quality,
)
from spark_filesets.llm.licence_templates import BASE_PHRASES
from spark_filesets.llm.licences import scan_licences
from spark_filesets.llm.near_duplicates import near_duplicate_groups
from spark_filesets.llm.packing import pack_sequences
from spark_filesets.llm.similar_vectors import similar_vector_groups
from spark_filesets.llm.tokens import tokenize_into_chunks
from spark_filesets.llm.top_k import top_k_inner_products
from spark_filesets.llm.vectors import select_valid_vectors

MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 1024

# Rejection predicates for the standard filters: too short, repetitive, too much upper case, contains symbols, duplicate.
STANDARD_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on two thirds of the documents and marking the rest ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(1, of=3)
    )
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, quantising vectors to units of 1/256."""
    vectors = select_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    ).selectExpr(
        "id AS vec_id", "transform(vector, x -> floor(256 * double(x))) AS embedding"
    )
    matches = top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return matches.withColumn("score", col("score").try_cast("bigint"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum instead of token ids."""
    return pack_sequences(
        standard_token_chunks(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.infer_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target.

    ``shards`` and ``positions`` are comma-separated lists with one entry for each time the document is sampled.
    """
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = standard_targets(sizes)
    placements = sort_array(collect_list(struct("epoch", "shard", "position"))).alias(
        "places"
    )
    sampled_docs = (
        mixing.plan_mix(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"), placements)
    )
    placement_exprs = (
        f"concat_ws(',', CAST(places.{name} AS array<string>)) AS {name}s"
        for name in ("shard", "position")
    )
    return (
        mixing.with_targets(sizes, targets)
        .join(sampled_docs, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            *placement_exprs,
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise licence matches per document: base phrase positions, all labels and maximum coverage."""
    scan_results = scan_licences(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn(
        "base", expr(f"filter(findings, f -> f.template < {len(BASE_PHRASES)})")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.coverage), 0) AS score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and neighbour count, using a cosine similarity threshold of 0.9."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document, listing all base pattern matches and any other matches classified as live."""
    docs = read_table(spark, data_dir, "documents")
    pattern_order = array_position(
        lit([kind.name for kind in credentials.SECRET_PATTERNS]), col("kind")
    ).alias("order")
    is_base = f"s.order <= {len(credentials.BASE_SECRET_PATTERNS)}"
    findings = (
        credentials.find_secrets(docs)
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(
                collect_list(struct("start", pattern_order, "end", "kind", "verdict"))
            ).alias("found")
        )
    )

    def count_spans(condition: str) -> str:
        return f"bigint(size(filter(found, s -> {condition})))"

    def format_spans(condition: str) -> str:
        spans = f"transform(filter(found, s -> {condition}), s -> concat(s.kind, ':', s.start, ':', s.end))"
        return f"array_join({spans}, ',')"

    return (
        credentials.with_findings(
            docs.select("doc_id", credentials.text_hash()), findings
        )
        .withColumn("found", coalesce("found", array()))
        .selectExpr(
            "doc_id",
            *(
                count_spans(f"s.kind = '{kind.name}'") + f" AS n_{kind.name}"
                for kind in credentials.BASE_SECRET_PATTERNS
            ),
            f"sha2({format_spans(is_base)}, 256) AS base_sha256",
            format_spans(f"{is_base} OR s.verdict = '{credentials.LIVE}'")
            + " AS spans",
            count_spans(f"s.verdict = '{credentials.LIVE}'") + " AS n_live",
            count_spans(f"s.verdict = '{credentials.EXAMPLE}'") + " AS n_examples",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the ``held_out`` quarter."""
    features = quality.text_features(read_table(spark, data_dir, "documents"))
    scores = quality.score_quality(
        features,
        train_standard_quality_model(features, read_table(spark, data_dir, "labels")),
    )
    return scores.select(
        "doc_id",
        _is_held_out(2, of=4),
        "score",
        expr(f"int(score >= {MIN_QUALITY}D) AS predicted"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a digest of the entity spans, and all spans including disclosing terms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated_docs = personal_data.find_personal_data(docs, personal_data.STRICT_POLICY)
    entity_kinds = [kind.name for kind in personal_data.PII_PATTERNS]

    def filter_spans(kind: str) -> str:
        return f"filter(spans, s -> s.kind = '{kind}')"

    def format_spans(kinds: list[str]) -> str:
        spans_by_kind = f"concat({', '.join(map(filter_spans, kinds))})"
        return f"array_join(transform({spans_by_kind}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return annotated_docs.selectExpr(
        "doc_id",
        *(f"bigint(size({filter_spans(kind)})) AS n_{kind}" for kind in entity_kinds),
        f"sha2({format_spans(entity_kinds)}, 256) AS base_sha256",
        f"{format_spans([*entity_kinds, personal_data.TERM_KIND])} AS spans",
        f"bigint(size({filter_spans(personal_data.TERM_KIND)})) AS n_terms",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what each ordering of the standard filters removes per language, and how much of it is labelled good or toxic."""
    metrics = filter_audit.compute_text_metrics(
        read_table(spark, data_dir, "documents"), keep=["lang"]
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    failure_exprs = (
        f"{condition} AS {name}" for name, condition in STANDARD_FILTERS.items()
    )
    filter_results = metrics.selectExpr("doc_id", "lang AS part", *failure_exprs).join(
        labels, "doc_id", "left"
    )
    audit = filter_audit.audit_filters(
        filter_results, list(STANDARD_FILTERS), marks=["good", "toxic"]
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def train_standard_quality_model(
    features: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train a quality model with the documents labelled good as positives, excluding those in the held-out quarter."""
    trusted_ids = labels.where((col("quality") == 1) & ~_is_held_out(2, of=4)).select(
        "doc_id"
    )
    return quality.train_quality_model(
        features, features.join(trusted_ids, "doc_id", "left_semi")
    )


def standard_targets(sizes: DataFrame) -> DataFrame:
    """Compute source targets with round-robin weights 3, 1, 2, a budget of 150% of all words and at most two epochs."""
    return mixing.source_targets(
        sizes,
        mixing.assign_round_robin_weights(sizes, (3, 1, 2)),
        budget=1.5,
        max_epochs=2,
    )


def standard_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks of at most 1,024 token ``ids`` and add their checksum, ``ids_crc32``."""
    return tokenize_into_chunks(
        docs, "byte_bpe_50k.json", SEQUENCE_TOKENS, end_id=2
    ).withColumn("ids_crc32", crc32("ids"))


def _is_held_out(fold: int, of: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {of} = {fold}").alias("held_out")
