"""Test batch job outputs, input validation and idempotency."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast import cli
from holdfast.customers import LABEL_COLUMN, COLUMN_TYPES
from holdfast.models.linear import load_model
from holdfast.operators.listings import paginate_scores
from holdfast.operators.quality import missing_values, schema_report
from holdfast.plans import logs, serving
from holdfast.queries import predictions, quality
from holdfast.sources import storage
from holdfast.sources.tables import read_customers, read_table
from tests.odd_rows import SECONDS_PER_DAY, HEADER, line
from tests.support import (
    NAN,
    assert_results_equal,
    at,
    make_customers,
    frame,
    collect_sorted_rows,
    read_stored_rows,
)


@pytest.fixture
def run(spark, workspace, monkeypatch):
    """Run a CLI job using the test's Spark session and workspace."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--workspace", workspace.root])


@pytest.fixture
def model(spark, odd_dir):
    return load_model(read_table(spark, odd_dir, "model_terms"))


@pytest.fixture
def inbox(odd_dir, tmp_path):
    """Write the edge-case customer exports to a directory of CSV files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for row in read_stored_rows(odd_dir, "customer_files"):
        (input_dir / f"{row['file_id']} é+%.csv").write_bytes(row["content"] or b"")
    return input_dir


def test_load_fails_without_input_or_accepted_files(run, workspace, tmp_path, capsys):
    assert run("load", "--input", tmp_path / "nowhere") == 1
    assert "No CSV input" in capsys.readouterr().err
    (tmp_path / "minor.csv").write_text(f"{HEADER}\n{line(1, age='17')}")
    assert run("load", "--input", tmp_path / "minor.csv") == 1
    assert "no file was accepted" in capsys.readouterr().err
    assert (
        not workspace.has_table("interim")
        and Path(workspace.path("reports", "sanity_checks")).exists()
    )


def test_write_json_replaces_file_atomically(spark, tmp_path):
    path = tmp_path / "document.json"
    storage.write_json(spark, str(path), "old")
    with path.open() as reader:
        storage.write_json(spark, str(path), ["new"])
        assert reader.read() == '"old"'
    assert storage.read_json(spark, str(path)) == ["new"]
    assert storage.children(spark, str(tmp_path)) == ["document.json"]


def test_every_customer_is_valid_or_quarantined(spark, odd_dir, workspace):
    customers = read_customers(spark, odd_dir)
    valid, quarantined = serving.validate_and_publish_customers(customers, workspace)
    assert_results_equal(valid.union(quarantined.select(customers.columns)), customers)


def test_scoring_validates_and_applies_model_version_and_threshold(
    run, odd_dir, workspace
):
    command = ("score", "--input", f"{odd_dir}/bank_customers.parquet")
    model_args = ("--model-terms", f"{odd_dir}/model_terms.parquet")
    assert run(*command) == 1
    assert run(*command, *model_args, "--model-version", "0") == 1
    assert run(*command, *model_args, "--threshold", 2) == 1
    assert (
        run(*command, *model_args, "--model-version", "2.2.0", "--threshold", 0.4) == 0
    )
    scored = workspace.read_table("scored_customers")
    settings = scored.selectExpr(
        "model_version",
        "threshold_used",
        "churn_prediction = (churn_probability >= 0.4)",
    )
    assert collect_sorted_rows(settings.distinct()) == [("2.2.0", 0.4, True)]


def test_uploads_are_exported_or_quarantined(spark, odd_dir, workspace, model):
    uploads = read_table(spark, odd_dir, "score_uploads")
    serving.score_uploads(uploads, workspace, model)
    export = serving.score_uploads(uploads.filter("upload_id < 9"), workspace, model)
    assert collect_sorted_rows(export.groupBy("upload_id").count()) == [
        (5, 1),
        (6, 2),
        (8, 1001),
    ]
    rejected = collect_sorted_rows(
        workspace.read_table("quarantined_uploads").select(
            "upload_id", "reason", "first_invalid_line"
        )
    )
    reasons = ["empty", "empty", "no_records", "not_csv", "missing_columns"]
    assert rejected == [
        *((upload_id, reason, None) for upload_id, reason in enumerate(reasons)),
        (7, "invalid_records", 2),
    ]


def test_batch_request_logging_is_idempotent(spark, odd_dir, workspace, model):
    requests = read_table(spark, odd_dir, "score_requests")
    assert serving.log_batch_requests(requests.limit(0), workspace, model).isEmpty()
    first_result = collect_sorted_rows(
        serving.log_batch_requests(requests, workspace, model)
    )
    assert (
        collect_sorted_rows(serving.log_batch_requests(requests, workspace, model))
        == first_result
        != []
    )


def test_load_rewrites_only_affected_partitions_and_is_idempotent(spark, workspace):
    def load(load_id: int, *days: int) -> list[tuple]:
        rows = [
            {"prediction_id": 10 * load_id + day, "ts": at(day * SECONDS_PER_DAY)}
            for day in days
        ]
        logs.load_predictions(frame(spark, "prediction_log", rows), workspace, load_id)
        rollup = logs.daily_metrics(workspace)
        return collect_sorted_rows(
            rollup.selectExpr("day(log_date)", "total_predictions", "last_load")
        )

    first_partition = Path(
        workspace.path("tables", "daily_metrics", "log_date=2025-03-01")
    )
    load(1, 0, 1)
    original_files = sorted(first_partition.iterdir())
    assert load(2, 1, 2) == [(1, 1, 1), (2, 2, 2), (3, 1, 2)]
    assert sorted(first_partition.iterdir()) == original_files
    assert load(1, 0, 1) == load(3) == [(1, 1, 1), (2, 2, 2), (3, 1, 2)]
    assert collect_sorted_rows(
        logs.prediction_log(workspace).read().groupBy("model_version").count()
    ) == [("1.0.0", 4)]


def test_rollup_updates_incrementally_and_rebuilds_missing_partition(
    spark, workspace, tmp_path
):
    def load(*scores: tuple[int, int, float]) -> list[tuple]:
        rows = [
            {"prediction_id": n, "ts": at(second), "churn_probability": p}
            for n, second, p in scores
        ]
        logs.log_predictions(frame(spark, "prediction_log", rows), workspace)
        return collect_sorted_rows(
            logs.daily_metrics(workspace).select(
                "total_predictions", "avg_churn_probability"
            )
        )

    assert load((1, 0, 0.25), (2, 7200, NAN)) == [(2, 0.25)]
    assert load((3, 7201, 0.75), (4, 50_000, 0.5)) == [(4, 0.5)]
    Path(logs.rollup_table(workspace).path, "log_date=2025-03-01").rename(
        tmp_path / "lost"
    )
    assert load((4, 50_000, 0.5)) == [(4, 0.5)]


def test_append_rejects_missing_key_and_schema_mismatch(spark, workspace):
    table = logs.metric_log(workspace)
    df = spark.sql("SELECT 1 AS id, timestamp_seconds(0) AS ts")
    with pytest.raises(ValueError, match="lack their key: name"):
        table.append(df, ["name"])
    table.append(df, ["id"])
    with pytest.raises(ValueError, match="holds struct<id:int"):
        table.append(df.withColumn("id", lit("1")), ["id"])


def test_daily_trend_prunes_rollup_partitions(spark, run, workspace, capsys):
    rows = [
        {
            "prediction_id": n,
            "ts": at(n // 2 * SECONDS_PER_DAY),
            "churn_prediction": n % 2 == 0,
        }
        for n in range(20)
    ]
    logs.log_predictions(frame(spark, "prediction_log", rows), workspace)
    trend = predictions.daily_trend(
        spark, "no tables are read", 2, date(2025, 3, 5), workspace.root
    )
    assert collect_sorted_rows(trend) == [
        (date(2025, 3, day), 6 - day, 2, 1, 0.5, 0.0) for day in (3, 4, 5)
    ]
    assert {Path(file).parent.name for file in trend.inputFiles()} == {
        f"log_date=2025-03-0{day}" for day in (3, 4, 5)
    }
    assert run("trend", "--days", 1) == 0
    assert capsys.readouterr().out.count("2025-03-") == 2


def test_weekly_report_publishes_summary_drift_and_alerts(
    spark, run, odd_dir, workspace
):
    inputs = {
        "--input": "bank_customers",
        "--requests": "request_log",
        "--host-samples": "host_samples",
    }
    command = [
        "weekly-report",
        *(f"{flag}={odd_dir}/{name}.parquet" for flag, name in inputs.items()),
    ]
    assert run(*command) == 1
    workspace.write_report("weekly_monitoring", spark.sql("SELECT -1 AS predictions"))
    assert (
        run(
            "load-predictions",
            "--input",
            f"{odd_dir}/prediction_log.parquet",
            "--load-id",
            1,
        )
        == run(*command)
        == 0
    )
    reports = ("weekly_monitoring", "weekly_drift", "fired_alerts")
    weekly_df, drift_df, alerts_df = (
        spark.read.json(workspace.path("reports", name)) for name in reports
    )
    totals = weekly_df.selectExpr(
        "sum(predictions)",
        "max(max_psi)",
        "sum(api_alerts + prediction_alerts + host_alerts)",
    )
    prediction_count = len(read_stored_rows(odd_dir, "prediction_log"))
    assert collect_sorted_rows(totals) == [
        (prediction_count, drift_df.agg(F.max("psi")).first()[0], alerts_df.count())
    ]


def test_metric_log_keeps_existing_rows_and_nulls_empty_tags(spark, workspace):
    def make_metric(name: str, tags_expr: str):
        return spark.sql(
            f"SELECT '{name}' metric_name, 1D metric_value, timestamp_seconds(0) ts, {tags_expr} tags"
        )

    untagged = make_metric("untagged", "CAST(map() AS MAP<STRING, STRING>)")
    logs.append_metrics(untagged, workspace)
    log = logs.append_metrics(
        untagged.union(make_metric("tagged", "map('zone', 'b', 'host', 'a')")),
        workspace,
    )
    assert collect_sorted_rows(log.select("metric_name", "tags")) == [
        ("tagged", '{"host":"a","zone":"b"}'),
        ("untagged", None),
    ]


def test_pagination_applies_filter_sort_and_page_size(spark):
    rows = [
        {
            "prediction_id": n,
            "churn_probability": 0.5,
            "confidence": -n,
            "churn_prediction": n > 5,
        }
        for n in range(9)
    ]
    page = paginate_scores(
        frame(spark, "prediction_log", rows),
        None,
        False,
        "confidence",
        descending=False,
        page=2,
        size=4,
    )
    result = collect_sorted_rows(
        page.select("position_no", "prediction_id", "matching_rows", "decision_label")
    )
    assert result == [(5, 1, 6, "Will Stay"), (6, 0, 6, "Will Stay")]


def test_schema_report(spark, odd_dir):
    assert quality.check_customer_schema(spark, odd_dir).filter("failed").isEmpty()
    casts = {
        "age": col("age").cast("double"),
        "credit_score": col("credit_score").cast("string"),
    }
    customers = (
        make_customers(spark, balance=[NAN, None, 1.0])
        .withColumns(casts)
        .drop("tenure")
    )
    findings = schema_report(customers, COLUMN_TYPES).filter(
        "status <> 'ok' OR null_count > 0"
    )
    assert collect_sorted_rows(
        findings.select("column_name", "status", "null_count", "failed")
    ) == [
        ("balance", "ok", 2, False),
        ("credit_score", "mistyped", 0, True),
        ("record_id", "extra", 0, False),
        ("tenure", "missing", None, True),
    ]


@pytest.mark.parametrize(
    ("command", "table", "published"),
    [
        (["features"], "bank_customers", "tables/selected_features"),
        (["explore"], "bank_customers", "reports/insights"),
        (
            ["check-models", "--model-terms", "{}/model_terms.parquet"],
            "bank_customers",
            "reports/model_check",
        ),
        (
            ["score-requests", "--model-terms", "{}/model_terms.parquet"],
            "score_requests",
            "tables/batch_log",
        ),
        (["log-metrics"], "host_samples", "tables/metric_log"),
        (["watch", "resource-alerts"], "host_samples", "tables/resource_alerts"),
    ],
)
def test_commands_publish_from_raw_tables(
    run, odd_dir, workspace, command, table, published
):
    assert (
        run(
            *(arg.format(odd_dir) for arg in command),
            "--input",
            f"{odd_dir}/{table}.parquet",
        )
        == 0
    )
    assert any(Path(workspace.path(published)).rglob("part-*"))


def test_segmentation_requires_key_but_not_label(
    spark, run, odd_dir, workspace, capsys
):
    assert run("segment", "--input", f"{odd_dir}/review_profiles.parquet") == 1
    assert "need a key" in capsys.readouterr().err
    customers = workspace.write_table(
        "interim", read_customers(spark, odd_dir).drop(LABEL_COLUMN)
    )
    assert run("assign-segments") == 1
    assert run("segment", "--features", "age", "balance") == run("assign-segments") == 0
    assignments = workspace.read_table("segment_assignments")
    assert_results_equal(
        workspace.read_table("segments").select(assignments.columns), assignments
    )
    assert assignments.count() == customers.count()
