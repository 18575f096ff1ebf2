import random
import re

import pytest

from spark_filesets.operators import rule_trie, selection
from spark_filesets.session import session_settings
from spark_filesets.sources.tables import MANIFEST_SCHEMA, SCHEMAS
from tests.support import assert_same_rows, executed_plan, make_df, count_shuffled_rows

WILDCARDS = {"**/": "(.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def matches_any(globs, key):
    patterns = (
        re.sub(
            r"(?s)\*\*/|\*\*|.", lambda m: WILDCARDS.get(m[0]) or re.escape(m[0]), glob
        )
        for glob in globs
    )
    return any(re.fullmatch(pattern, key, re.DOTALL) for pattern in patterns)


def rule_matches(rule, key, size, mtime_ms):
    _, _, prefix, *glob_lists, min_size, max_size, since_ms, until_ms, _ = rule
    include, exclude = (
        [glob for glob in globs or () if glob is not None] for globs in glob_lists
    )
    is_in_bounds = (min_size or 0) <= size <= (max_size or 9) and (
        since_ms or 0
    ) <= mtime_ms < (until_ms or 9)
    is_included = key.startswith(prefix or "") and matches_any(include or ["**"], key)
    return is_in_bounds and is_included and not matches_any(exclude, key)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_bytes", ["33554432", "1"])
def test_trie_matches_brute_force_rule_evaluation(spark, broadcast_bytes):
    rng = random.Random(4)

    def random_text(tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    def random_globs():
        return rng.choice(
            [
                None,
                [None],
                [
                    random_text(["a", "😀", "/", *WILDCARDS], 4)
                    for _ in range(rng.randrange(4))
                ],
            ]
        )

    def random_bounds():
        return (rng.choice([None, None, rng.randint(1, 4)]) for _ in range(4))

    rules = [
        (
            n,
            "rm",
            rng.choice([None, random_text("a😀/", 3)]),
            random_globs(),
            random_globs(),
            *random_bounds(),
            None,
        )
        for n in range(400)
    ]
    objects = [
        (key, rng.randrange(5), rng.randrange(5))
        for key in sorted({random_text("aa😀/\n", 5) for _ in range(300)})
    ]
    with session_settings(spark, {"spark.filesets.broadcastBytes": broadcast_bytes}):
        matches = selection.match_rules(
            make_df(spark, objects, MANIFEST_SCHEMA),
            make_df(spark, rules, SCHEMAS["selection_rules"]),
        )
    expected = [
        (rule[0], *row[:2])
        for rule in rules
        for row in objects
        if rule_matches(rule, *row)
    ]
    assert_same_rows(matches.collect(), expected)


def test_ten_thousand_rules_use_single_scan_with_no_extra_candidates(spark):
    manifest = spark.range(20_000).selectExpr(
        "format_string('team-%d/job-%d-run-%d.log', id % 100, id % 10000, id) AS key",
        "id AS size",
        "0L AS mtime_ms",
    )
    rule_rows = [
        (n, "rm", f"team-{n % 100}/", [f"team-{n % 100}/job-{n}-*.log"])
        for n in range(10_000)
    ]
    rules = make_df(spark, rule_rows, SCHEMAS["selection_rules"])
    matches = selection.match_rules(manifest, rules)
    assert executed_plan(matches).count("Range (0, 20000") == 1
    assert_same_rows(
        matches.select("rule_id", "size").collect(),
        [(n % 10_000, n) for n in range(20_000)],
    )
    assert rule_trie.find_candidate_rules(manifest, rules).count() == 20_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_trie_above_broadcast_threshold_does_not_shuffle_objects_per_level(spark):
    common_prefix = "deep/" * 12
    manifest = spark.range(3000).selectExpr(
        f"concat('{common_prefix}', id % 100, '/', id) AS key",
        "id AS size",
        "0L AS mtime_ms",
    )
    rules = make_df(
        spark,
        [(n, "rm", f"{common_prefix}{n}/") for n in range(100)],
        SCHEMAS["selection_rules"],
    )
    with session_settings(spark, {"spark.filesets.broadcastBytes": "1"}):
        matches = rule_trie.selections(manifest, rules).select("rule_id", "size")
        assert rule_trie.selections(manifest.limit(0), rules).isEmpty()
    assert_same_rows(matches.collect(), [(n % 100, n) for n in range(3000)])
    assert count_shuffled_rows(matches) <= 2 * (3000 + 100)
