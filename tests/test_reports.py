from spark_filesets.reports import duplicates, estimates, usage
from spark_filesets.sources.tables import MANIFEST_SCHEMA
from tests.support import as_dict, make_df


def test_reports_include_total_row_for_empty_manifest(spark):
    empty_df = make_df(spark, [], MANIFEST_SCHEMA)
    assert usage.usage_by_prefix_and_type(empty_df).collect() == [("*", "*", 0, 0, 0)]
    assert estimates.size_quantiles(empty_df).collect() == [("*", 0, None, None, None)]
    assert estimates.estimate_distinct_contents(
        estimates.build_content_sketches(empty_df, empty_df)
    ).collect() == [("*", 0, 0, 0, 0)]


def test_identical_directories_are_deduplicated_before_comparison(spark, monkeypatch):
    original_similar_sets = duplicates._similar_sets
    member_counts = []

    def spy_similar_sets(members, threshold):
        member_counts.append(members.count())
        return original_similar_sets(members, threshold)

    monkeypatch.setattr(duplicates, "_similar_sets", spy_similar_sets)
    releases = spark.range(300 * 1000 + 900).selectExpr(
        "concat(id DIV 1000, '/', id % 1000) AS key",
        "1L AS size",
        "string(id % 1000) AS sha256",
    )
    pair_counts = (
        duplicates.find_similar_directory_pairs(releases, 0.8)
        .groupBy("similarity")
        .count()
    )
    assert as_dict(pair_counts, "similarity", "count") == {
        1.0: 300 * 299 // 2,
        0.9: 300,
    }
    assert member_counts == [1900]
