import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spark_filesets.functions.times import HOUR_MS, epoch_ms
from spark_filesets.models import linear, queries, rewrites, transfers
from spark_filesets.models.anomalies import detect_anomalous_hours
from spark_filesets.sources.tables import SCHEMAS, read_table
from tests.support import as_dict, make_df, run_sql


def area_under_curve(df, label_col):
    """Return the ROC AUC: the fraction of positive/negative pairs in which the positive row has the higher risk."""
    scored = df.toPandas()
    assert scored.risk.between(0, 1).all()
    n_pos = scored[label_col].sum()
    n_neg = (~scored[label_col]).sum()
    return (scored.risk.rank()[scored[label_col]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    split_ms = epoch_ms(queries.HELD_OUT_FROM)
    sql = f"SELECT median(duration_ms) FROM transfer_log WHERE status = 'done' AND started_ms < {split_ms}"
    [(median_ms,)] = run_sql(sql, data_dir)[1]
    scored = (
        queries.transfer_time_model(spark, str(data_dir))
        .where("actual_ms >= 0")
        .toPandas()
    )

    def mean_abs_log_error(predicted_ms):
        return np.abs(np.log1p(predicted_ms) - np.log1p(scored.actual_ms)).mean()

    assert mean_abs_log_error(scored.predicted_ms) <= 0.5 * mean_abs_log_error(
        median_ms
    )


def test_failure_model_ranks_failures_above_successes_on_holdout(spark, sample_tables):
    assert (
        area_under_curve(
            queries.transfer_failure_model(spark, str(sample_tables / "sf0.1")),
            "failed",
        )
        >= 0.7
    )


def test_backtest_ranks_changed_objects_first_without_target_leakage(
    spark, sample_tables, tmp_path
):
    history = read_table(spark, str(sample_tables / "sf0.1"), "listing_history")
    baseline = rewrites.backtest(history, tmp_path / "honest")
    assert area_under_curve(baseline, "changed") >= 0.8
    altered_history = history.withColumn(
        "size", expr("if(listed_on = DATE '2024-07-01', 1, size)")
    )
    risks = as_dict(
        rewrites.backtest(altered_history, tmp_path / "other"), "key", "risk"
    )
    assert risks == pytest.approx(as_dict(baseline, "key", "risk"))
    assert rewrites.backtest(
        history.where("listed_on > DATE '2024-06-20'"), tmp_path / "short"
    ).isEmpty()


def test_models_learn_slow_flaky_site_and_predict_intermediate_values_for_unknown_site(
    spark, tmp_path
):
    runs = [
        (1, "cp", None, "s://good/a", False, 0, None),
        (2, "cp", None, "s://bad/b/", False, 0, None),
    ]
    outcomes = [(1, "done", 10), (2, "done", 1000), (2, "failed", 1)] * 500 + [
        (1, "done", None),
        (1, "done", -1),
    ]
    log = [
        (entry_id, run_id, "key", None, "copy", status, None, None, -1, duration_ms)
        for entry_id, (run_id, status, duration_ms) in enumerate(
            [*outcomes, (3, "done", None)]
        )
    ]
    duplicated_log = make_df(spark, log * 2, SCHEMAS["transfer_log"])
    attempts = transfers.get_attempts(
        duplicated_log, make_df(spark, runs, SCHEMAS["transfer_runs"])
    )
    transfers.train_duration_model(attempts.where("run_id < 3"), tmp_path / "time")
    transfers.train_failure_model(attempts.where("run_id < 3"), tmp_path / "risk")
    planned = attempts.drop("entry_id", "duration_ms", "failed").distinct()
    scored = transfers.predict_failures(
        transfers.predict_durations(planned, tmp_path / "time"), tmp_path / "risk"
    )
    good, bad, unknown = scored.orderBy("run_id").collect()
    assert (good.predicted_ms, bad.predicted_ms) == pytest.approx((10, 1000), rel=0.1)
    assert (good.risk, bad.risk) == pytest.approx((0, 0.5), abs=0.1)
    assert (
        good.predicted_ms < unknown.predicted_ms < bad.predicted_ms
        and good.risk < unknown.risk < bad.risk
    )


def test_model_predicts_without_training_data(spark, awkward_dir):
    scored = queries.transfer_time_model(
        spark, str(awkward_dir), held_out_from="1970-01-01"
    )
    predictions = as_dict(scored, "entry_id", "predicted_ms")
    assert predictions and all(
        0 <= predicted_ms < 10 for predicted_ms in predictions.values()
    )


def test_flags_only_bulk_changes_to_existing_objects(spark):
    rng = random.Random(2)
    manifest = [
        (f"{prefix}/{number}",) for prefix in ("busy", "quiet") for number in range(500)
    ]
    events = [
        (f"busy/{rng.randrange(500)}", "put", hour)
        for hour in range(100)
        for _ in range(rng.randint(40, 70))
    ]
    events += [(f"quiet/{number}", "delete", 30) for number in range(60)]
    events += [(f"busy/{number}", "put", 40) for number in range(400)]
    events += [(f"quiet/new-{number}", "put", 50) for number in range(400)] + [
        ("quiet/1", "put", 60)
    ] * 400
    event_rows = [(key, op, hour * HOUR_MS) for key, op, hour in events]
    feed = make_df(spark, event_rows, "key string, op string, event_ms bigint")
    flagged = detect_anomalous_hours(
        feed, make_df(spark, manifest, "key string")
    ).where("unusual")
    assert as_dict(flagged, "hour_ms", "prefix", "kind") == {
        30 * HOUR_MS: ("quiet/", "delete"),
        40 * HOUR_MS: ("busy/", "rewrite"),
    }


@pytest.mark.parametrize("family", ["binomial", "gaussian"])
def test_linear_model_learns_every_value_of_high_cardinality_feature(
    spark, tmp_path, family
):
    examples = spark.range(5000 * 60).select(
        linear.traits({"prefix": "id % 5000"}), expr("id % 2 AS label")
    )
    linear.fit(examples, family, tmp_path / "model")
    scored = linear.predict(examples.distinct(), tmp_path / "model")
    assert scored.where("abs(prediction - label) < 0.35").count() == 5000


def flagged_hours(spark, events, n_objects):
    event_rows = [(key, op, hour * HOUR_MS) for key, op, hour in events]
    feed = make_df(spark, event_rows, "key string, op string, event_ms bigint")
    manifest = make_df(
        spark, [(f"p/{number}",) for number in range(n_objects)], "key string"
    )
    return {
        hour_ms // HOUR_MS
        for hour_ms in as_dict(
            detect_anomalous_hours(feed, manifest).where("unusual"), "hour_ms"
        )
    }


def test_flags_bulk_delete_with_no_prior_deletes(spark):
    deletes = [(f"p/{number}", "delete", 300) for number in range(500)]
    assert flagged_hours(
        spark, [(f"p/new-{hour}", "put", hour) for hour in range(300)] + deletes, 500
    ) == {300}
    assert flagged_hours(spark, deletes, 500) == {300}


def test_flags_sustained_attack_but_not_nightly_job_or_sparse_old_events(spark):
    rng = random.Random(3)

    def make_rewrites(hours, n_per_hour):
        return [
            (f"p/{number}", "put", hour)
            for hour in hours
            for number in rng.sample(range(5000), n_per_hour)
        ]

    baseline = (
        make_rewrites(range(240), 20)
        + make_rewrites(range(3, 240, 24), 60)
        + make_rewrites(range(-2000, 0, 50), 1)
    )
    assert flagged_hours(
        spark, baseline + make_rewrites(range(100, 148), 400), 5000
    ) == set(range(100, 148))
