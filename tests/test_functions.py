import itertools
import random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from spark_filesets import ls_level, match
from spark_filesets.functions import keys
from spark_filesets.functions.graphs import connected_components, resolve_chains
from spark_filesets.functions.ordered import with_running_totals, asof_join_forward
from spark_filesets.functions.skew import salted_join, split_join, with_group_totals
from spark_filesets.operators import selection
from spark_filesets.operators.selection import Selection
from spark_filesets.session import session_settings
from spark_filesets.sources.tables import read_table
from tests.support import as_dict, assert_same_rows, make_df, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def glob_matches(glob, key):
    """Return whether the key matches the glob, using a recursive reference implementation."""
    if glob.startswith("**/") and glob_matches(glob[3:], key):
        return True
    if glob.startswith("**"):
        return any(
            glob_matches(glob[2:], key[offset:]) for offset in range(len(key) + 1)
        )
    if glob.startswith("*"):
        return any(
            glob_matches(glob[1:], key[offset:])
            for offset in range(len(key.partition("/")[0]) + 1)
        )
    if not glob or not key:
        return glob == key
    return (key[0] != "/" if glob[0] == "?" else key[0] == glob[0]) and glob_matches(
        glob[1:], key[1:]
    )


def test_globs_match_reference_implementation(spark):
    rng = random.Random(3)
    tokens = ["*", "**", "**/", "?", "/", "a", ".", "\n", "📁"]
    globs = ["[a]", "\\E", "'", "**/*", "**/**"]
    globs += ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(80)]
    names = [
        *globs[:3],
        *(
            "".join(name)
            for n in range(1, 5)
            for name in itertools.product("a/.\n📁", repeat=n)
        ),
    ]
    matches_df = make_df(spark, [(name,) for name in names], "key string").selectExpr(
        "key",
        f"array({', '.join(Selection(include=[glob]).sql() for glob in globs)}) AS hits",
    )
    assert as_dict(matches_df, "key", "hits") == {
        name: [glob_matches(glob, name) for glob in globs] for name in names
    }


def test_rejects_bare_string_include_and_prefix_without_trailing_slash(spark):
    with pytest.raises(TypeError):
        match(spark.range(0), include="*.log")
    with pytest.raises(ValueError):
        ls_level(spark.range(0), "logs")


@pytest.mark.parametrize("evaluate", [selection.match_rules, selection.first_rule])
def test_literal_and_trie_rule_evaluation_are_equivalent(
    spark, awkward_dir, monkeypatch, evaluate
):
    manifest, rules = (
        read_table(spark, str(awkward_dir), name)
        for name in ("src_manifest", "selection_rules")
    )
    literal_results = evaluate(manifest, rules).collect()
    monkeypatch.setattr(selection, "MAX_LITERAL_RULES", 3)
    assert_same_rows(evaluate(manifest, rules).collect(), literal_results)
    assert evaluate(manifest, rules.limit(0)).where("rule_id IS NOT NULL").isEmpty()


def test_key_functions_validate_and_extract_path_components(spark):
    columns = [
        keys.is_valid(),
        keys.top_prefix(),
        keys.directory(),
        keys.name(),
        keys.depth(),
        keys.ancestors(),
    ]
    expected = {
        "a": (True, "", "", "a", 0, []),
        "é/📁\n/...": (True, "é/", "é/📁\n/", "...", 2, ["é/", "é/📁\n/"]),
        "a/../": (False, "a/", "a/../", "", 2, ["a/", "a/../"]),
        None: (False, None, None, None, None, None),
    }
    rows = (
        make_df(spark, [(key,) for key in expected], "key string")
        .select("key", *columns)
        .collect()
    )
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_running_totals_match_window_functions_and_split_skewed_group(spark):
    df = spark.range(4000).selectExpr(
        "id", "if(id % 10 < 8, 50, id % 97) g", "if(id % 7 = 0, NULL, hash(id)) v"
    )
    totals_df = with_running_totals(
        df, ["g"], [desc("id")], total=("sum", "v"), low=("min", "v"), high=("max", "v")
    )
    window_exprs = (
        f"{function}(v) OVER (PARTITION BY g ORDER BY id DESC)"
        for function in ("sum", "min", "max")
    )
    assert_same_rows(totals_df.collect(), df.selectExpr("*", *window_exprs).collect())
    assert max_partition_fraction(totals_df) < 0.4
    assert (
        with_running_totals(df.limit(0), [], ["id"], total=("sum", "v")).collect() == []
    )


@pytest.mark.parametrize(
    "strictly_later, expected",
    [(False, {1: 5, 5: 5, 6: 9, 10: None}), (True, {1: 5, 5: 9, 6: 9, 10: None})],
)
def test_asof_join_forward_matches_next_target(spark, strictly_later, expected):
    df = make_df(
        spark, [("a", timestamp) for timestamp in expected], "key string, at int"
    )
    targets_df = make_df(spark, [("a", 5), ("a", 9), ("b", 11)], "key string, at int")
    joined_df = asof_join_forward(
        df, targets_df, ["key"], ["at"], strictly_later=strictly_later
    )
    assert as_dict(joined_df, "at", "next.at") == expected


def test_salted_joins_distribute_hot_key_and_preserve_rows(spark):
    df = spark.range(4000).selectExpr("id", "if(id % 10 < 8, 0, id % 13) AS g")
    totals_df = with_group_totals(df, ["g"], spread_by=["id"], n="count(*)")
    assert_same_rows(
        totals_df.collect(),
        df.selectExpr("g", "id", "count(*) OVER (PARTITION BY g)").collect(),
    )
    lookup_df = make_df(spark, [(0, "x"), (0, "y"), (3, "z")], "g bigint, fact string")
    joined_df = salted_join(df, lookup_df, ["g"], "left", spread_by=["id"])
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "g", "left").collect())
    assert (
        max(max_partition_fraction(totals_df), max_partition_fraction(joined_df)) < 0.4
    )


def test_split_join_distributes_hot_key_without_replicating_other_keys(spark):
    df = spark.range(200_000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN id % 5000 ELSE 0 END AS g"
    )
    lookup_df = spark.range(5002).selectExpr(
        "nullif(id % 5001, 5000) AS g", "id AS fact"
    )
    joined_df = split_join(df, lookup_df, "g", spread_by=["id"])
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "g").collect())
    assert count_shuffled_rows(joined_df) < 180_000 + 5100
    assert max_partition_fraction(joined_df) < 0.5


def test_resolve_chains_handles_merges_and_cycles(spark):
    path = random.Random(5).sample(range(100), 70)
    cycle = random.Random(6).sample(range(100, 200), 37)
    edges = [
        *itertools.zip_longest(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (500, path[60]),
        (600, 600),
    ]
    expected = {node: (False, path[-1], 70 - i) for i, node in enumerate(path)}
    expected |= dict.fromkeys(cycle, (True, min(cycle), None)) | {
        500: (False, path[-1], 11),
        600: (True, 600, None),
    }
    chains_df = resolve_chains(make_df(spark, edges, "node bigint, next bigint"))
    assert as_dict(chains_df, "node", "in_cycle", "last", "hops") == expected


def test_connected_components_of_path_and_star_spanning_multiple_batches(spark):
    path = [f"p{i}" for i in random.Random(8).sample(range(400), 400)]
    edges = [
        *itertools.pairwise(path),
        *(("hub", f"s{i}") for i in range(200)),
        ("alone", "alone"),
    ]
    random.Random(9).shuffle(edges)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        labels = as_dict(
            connected_components(make_df(spark, edges, "a string, b string")),
            "node",
            "component",
        )
    components = {
        label: {node for node in labels if labels[node] == label}
        for label in set(labels.values())
    }
    assert sorted(components.values(), key=len) == [
        {"alone"},
        {"hub", *(f"s{i}" for i in range(200))},
        set(path),
    ]
