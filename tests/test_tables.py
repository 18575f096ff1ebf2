"""Tests for saved tables and the jobs that update them."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spark_filesets import FilesetError, load_table, save_table
from spark_filesets.history import queries as history
from spark_filesets.history.runs import read_worklist
from spark_filesets.history.versions import merge_listing, update_versions
from spark_filesets.plans import queries as plans
from spark_filesets.plans.workload import read_wave
from spark_filesets.reports.browse import export_pages
from spark_filesets.sources import queries as sources
from spark_filesets.sources.raw_listing import validate_lines
from spark_filesets.sources.tables import SCHEMAS, read_table
from spark_filesets.workspace import get_workspace_dir
from tests.support import as_dict, assert_same_rows, make_df, run_sql, sql_file


def test_failed_save_does_not_affect_table_or_existing_readers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, tmp_path)
    original_df = save_table(spark.range(2), tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        save_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            tmp_path,
        )
    assert load_table(spark, tmp_path).count() == 2
    save_table(
        spark.range(0).selectExpr("id", "'a' AS part"), tmp_path, partition_by=["part"]
    )
    assert (
        load_table(spark, tmp_path).columns,
        load_table(spark, tmp_path).count(),
    ) == (["id", "part"], 0)
    assert original_df.count() == 2


def test_glob_characters_in_table_path_are_treated_literally(spark, tmp_path):
    save_table(spark.range(9), tmp_path / "a1bx")
    for n_rows in (1, 2):
        assert save_table(spark.range(n_rows), tmp_path / "a[1]{b}*").count() == n_rows
    assert load_table(spark, tmp_path / "a[1]{b}*").count() == 2


def test_workspace_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(FilesetError, match="spark.checkpoint.dir"):
        get_workspace_dir(session)


def test_workspace_is_direct_child_of_configured_checkpoint_dir(spark, tmp_path):
    sc = spark.sparkContext
    original_dir = get_workspace_dir(spark)
    conf = {"spark.checkpoint.dir": f"{tmp_path}/"}
    session = SimpleNamespace(
        sparkContext=sc, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    try:
        assert (
            get_workspace_dir(session)
            == get_workspace_dir(session)
            == sc.getCheckpointDir()
        )
        assert Path(get_workspace_dir(session).removeprefix("file:")).parent == tmp_path
    finally:
        sc.setCheckpointDir(original_dir.rpartition("/")[0])


def test_reimport_overwrites_manifest_and_quarantine(spark, awkward_dir, tmp_path):
    for _ in range(2):
        verdicts = as_dict(
            sources.import_listing(spark, str(awkward_dir), str(tmp_path)),
            "line_id",
            "verdict",
        )
    quarantined = as_dict(
        load_table(spark, tmp_path / "quarantine"), "line_id", "verdict"
    )
    assert quarantined == {
        line_id: verdict for line_id, verdict in verdicts.items() if verdict != "kept"
    }
    assert (
        load_table(spark, tmp_path / "manifest").count()
        == len(verdicts) - len(quarantined)
        > 0
    )


def test_validate_lines_rejects_json_that_lenient_parsers_accept(spark):
    # Synthetic input: every line except the first is intentionally invalid.
    lines = {
        ' {"k\\u0065y": "\\ud83d\\udcc1", "size": 0, "mtime_ms": 9223372036854775807} ': "kept",
        '{"key": "a", "size": -0, "mtime_ms": 1}': "bad_value",
        '{"key": "a", "size": 1e3, "mtime_ms": 1}': "bad_value",
        '{"key": "a", "size": %s, "mtime_ms": 1}' % ("9" * 5000): "bad_value",
        '{"key": "a", "size": 01, "mtime_ms": 1}': "malformed",
        '{"key": "a", "size": 1, "mtime_ms": 1, "x": NaN}': "malformed",
        '{"key": "\\ud800", "size": 1, "mtime_ms": 1}': "bad_key",
    }
    validated_df = validate_lines(
        make_df(spark, enumerate(lines), SCHEMAS["listing_lines"])
    )
    assert as_dict(validated_df, "line_id", "verdict") == dict(
        enumerate(lines.values())
    )


def test_manifest_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        sources.manifest_upsert(spark, str(awkward_dir), str(tmp_path)).collect()
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_version_table_merges_listings_incrementally(spark, awkward_dir, tmp_path):
    listings = read_table(spark, str(awkward_dir), "listing_history")
    _, expected = run_sql(sql_file(history.object_versions).read_text(), awkward_dir)
    update_versions(listings.where("listed_on < DATE '2024-05-02'"), tmp_path)
    assert_same_rows(update_versions(listings, tmp_path).collect(), expected)
    assert_same_rows(
        merge_listing(listings, date(2024, 7, 1), tmp_path).collect(), expected
    )
    with pytest.raises(ValueError):
        merge_listing(listings, date(2024, 5, 1), tmp_path)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exported_pages_contain_all_keys_in_order(spark, awkward_dir, tmp_path):
    manifest = read_table(spark, str(awkward_dir), "src_manifest")
    keys = sorted(as_dict(manifest, "key"))
    index = as_dict(export_pages(manifest, tmp_path, page_size=50), "page", "first_key")
    assert index == dict(enumerate(keys[::50]))
    files = sorted(Path(tmp_path, "lines").glob("*/part-*"))
    lines = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(files) > 1
    assert [(line["page"], line["key"]) for line in lines] == [
        (i // 50, key) for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    "job, read_one, column",
    [
        (plans.transfer_waves, read_wave, "wave"),
        (history.resume_worklist, read_worklist, "run_id"),
    ],
)
def test_worklist_read_uses_predicate_pushdown(
    spark, awkward_dir, tmp_path, capsys, job, read_one, column
):
    rows = job(spark, str(awkward_dir), str(tmp_path)).collect()
    filter_value = rows[0][column]
    filtered_df = read_one(spark, tmp_path, filter_value)
    assert_same_rows(
        filtered_df.collect(), [row for row in rows if row[column] == filter_value]
    )
    filtered_df.explain("formatted")
    assert f"EqualTo({column},{filter_value})" in capsys.readouterr().out
