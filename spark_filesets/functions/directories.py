"""Aggregations over directory subtrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import AggregateSpec


def union_manifests(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Union two manifests, adding a ``side`` column that identifies each row's origin."""
    return src.selectExpr("'src' AS side", "*").unionByName(
        dst.selectExpr("'dst' AS side", "*"), allowMissingColumns=True
    )


def subtree_totals(
    manifest: DataFrame, group_cols: Sequence[str] = (), **aggregates: AggregateSpec
) -> DataFrame:
    """Aggregate all objects under each ``directory`` recursively, excluding the root.

    Objects are pre-aggregated by parent directory, so only directory rows are exploded per ancestor. Partial
    aggregation then prevents top-level directories from skewing the shuffle.
    """
    directory_totals = manifest.groupBy(
        *group_cols, keys.directory().alias("holder")
    ).agg(
        *(
            F.expr(f"{function}({expr})").alias(name)
            for name, (function, expr) in aggregates.items()
        )
    )
    return (
        directory_totals.withColumn("directory", explode(keys.ancestors("holder")))
        .groupBy(*group_cols, "directory")
        .agg(
            *(
                F.expr(f"{function}({name})").alias(name)
                for name, (function, _) in aggregates.items()
            )
        )
    )
