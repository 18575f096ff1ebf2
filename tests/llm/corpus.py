"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = """id size score kept bucket label cost first weight target shard position row spans item ticket
    group bin offset host wrapper vector cell features count owner n_words lang_pred with.dot""".split()


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def documents(
    spark: SparkSession, texts: list[str | None], n_partitions: int = 3
) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_NAMES))
