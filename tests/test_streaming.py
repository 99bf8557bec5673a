"""Test that streaming results match batch results regardless of arrival order, restarts or failures."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.models.linear import load_model
from holdfast.operators import traffic, trends
from holdfast.operators.throttle import RateLimit
from holdfast.plans import logs, serving
from holdfast.queries import monitoring_sql, predictions_sql, scoring_sql
from holdfast.sources import stores
from holdfast.sources.tables import read_table, stream_path
from holdfast.streaming import aggregates, revisions
from holdfast.streaming.serving import scoring_service
from tests.rate_limit import generate_high_traffic_log, reference_rejections
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    at,
    collect_sorted_rows,
    run_sql,
    read_stored_rows,
)


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    """Run a streaming job once per batch. Fail the last batch between its write and its commit, then retry it."""

    def run_batches(make_job, table: str, batches: list[list[dict]]):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = make_job(stream_path(spark, str(input_dir), table), workspace)

        def store_and_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was confirmed")

        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{batch_number}.parquet"
            )
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    replace(job, store=store_and_fail).catch_up()
            result = job.catch_up()
        return result

    return run_batches


def shuffle_into_batches(rows: list[dict], num_batches: int = 2) -> list[list[dict]]:
    return [
        batch.tolist()
        for batch in np.array_split(
            np.random.default_rng(5).permutation(rows), num_batches
        )
    ]


@pytest.mark.parametrize(
    ("monitor", "table", "statement"),
    [
        (
            aggregates.daily_metrics,
            "prediction_log",
            predictions_sql.DAILY_METRICS_STREAM,
        ),
        (
            aggregates.churn_shares,
            "prediction_log",
            predictions_sql.POSITIVE_SHARE_STREAM,
        ),
        (
            aggregates.event_counters,
            "request_log",
            monitoring_sql.EVENT_COUNTERS_STREAM,
        ),
        (aggregates.error_rates, "request_log", monitoring_sql.ERROR_RATE_STREAM),
        (
            aggregates.resource_alerts,
            "host_samples",
            monitoring_sql.SYSTEM_ALERT_STREAM,
        ),
        (
            revisions.heartbeat_gaps,
            "host_samples",
            monitoring_sql.HEARTBEAT_GAPS_STREAM,
        ),
        (revisions.open_alerts, "alert_calls", monitoring_sql.ACTIVE_ALERTS_STREAM),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql_despite_late_rows_duplicates_and_restarts(
    deliver, odd_dir, monitor, table, statement
):
    result = deliver(
        monitor, table, shuffle_into_batches(read_stored_rows(odd_dir, table))
    )
    expected = run_sql(odd_dir, statement)
    assert_results_equal(
        result.drop("served_predictions", "churn_rate", "last_load"), expected
    )


def test_tail_latencies_merge_across_batches(spark, deliver, odd_dir):
    result = deliver(
        aggregates.tail_latencies,
        "request_log",
        shuffle_into_batches(read_stored_rows(odd_dir, "request_log")),
    )
    assert_results_equal(
        result, traffic.tail_latencies(read_table(spark, odd_dir, "request_log"))
    )


def test_detects_heartbeat_gap_when_only_other_hosts_report(deliver):
    def make_heartbeats(host, *seconds):
        return [
            {"host_name": host, "ts": at(second), "is_up": True} for second in seconds
        ]

    result = deliver(
        revisions.heartbeat_gaps,
        "host_samples",
        [
            make_heartbeats("a", 0) + make_heartbeats("b", 30),
            [],
            make_heartbeats("b", 60, 90),
        ],
    )
    assert collect_sorted_rows(result) == [("a", at(0), None, None)]


@pytest.mark.parametrize("in_order", [True, False])
def test_rate_limit_decisions_are_recomputed_for_late_requests(deliver, in_order):
    log = sorted(generate_high_traffic_log(6), key=lambda request: request["ts"])
    limit = RateLimit(5, 10)
    batches = (
        [log[:200], log[200:330], log[330:]] if in_order else shuffle_into_batches(log)
    )
    result = deliver(
        partial(revisions.throttled_requests, limit=limit), "request_log", batches
    )
    assert collect_sorted_rows(result) == reference_rejections(log, limit)


def test_each_request_is_logged_or_quarantined_once(spark, deliver, odd_dir, workspace):
    requests = read_stored_rows(odd_dir, "score_requests")
    model = load_model(read_table(spark, odd_dir, "model_terms"))
    log = deliver(
        partial(scoring_service, model=model),
        "score_requests",
        shuffle_into_batches(requests),
    )
    expected = run_sql(odd_dir, scoring_sql.SCORE_REQUEST_STREAM)
    assert_results_equal(log.select(expected.schema.names), expected)
    assert_results_equal(
        serving.batch_log(workspace).read().drop("log_date"),
        run_sql(odd_dir, scoring_sql.LOG_SCORED_BATCHES),
    )
    id_format_check = "prediction_id = IF(batch_id IS NULL, request_id, concat(batch_id, '_', item_no))"
    assert collect_sorted_rows(
        log.selectExpr(
            "prediction_type", "batch_id IS NULL", id_format_check
        ).distinct()
    ) == [
        ("batch", False, True),
        ("single", True, True),
    ]
    expected_rollup = trends.daily_rollup(log)
    assert_results_equal(
        logs.daily_metrics(workspace).select(expected_rollup.columns), expected_rollup
    )
    logs.load_predictions(log, workspace, load_id=1)
    assert logs.prediction_log(workspace).read().count() == len(expected)
    assert '"Age":31' in log.filter("request_id = 'odd-0'").first().customer_data

    rejections = collect_sorted_rows(
        serving.rejected_requests(workspace).read().select("request_id", "reason")
    )
    expected_rejected_ids = {request["request_id"] for request in requests} - set(
        expected["request_id"].to_pylist()
    )
    assert [request_id for request_id, _ in rejections] == sorted(expected_rejected_ids)
    assert {reason for _, reason in rejections} == {
        "unknown_endpoint",
        "unreadable_body",
        "no_records",
        "invalid_records",
    }


def test_late_request_in_long_burst_shifts_subsequent_rate_limit_decisions(deliver):
    def make_request(request_id: int, second: float) -> dict:
        return {
            "request_id": request_id,
            "ts": at(second),
            "endpoint": "/predict",
            "client_host": "peer",
        }

    burst = [make_request(second, second) for second in range(2, 120)]
    limit = RateLimit(1, 10)
    result = deliver(
        partial(revisions.throttled_requests, limit=limit),
        "request_log",
        [burst, [make_request(0, 0)]],
    )
    assert [row[0] for row in collect_sorted_rows(result)] == [
        second for second in range(2, 120) if second % 11
    ]


def test_keyed_table_applies_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MERGE_EVERY", 3)
    table, expected = stores.KeyedTable(spark, str(tmp_path), ["id"]), {}
    for batch_id in range(11):
        updates_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id", f"{batch_id} AS edition"
        )
        table.upsert(
            updates_df,
            batch_id,
            replacing=(
                table.read(batch_id - 1).filter("id % 2 = 0") if batch_id else None
            ),
        )
        expected = {
            key: version for key, version in expected.items() if key % 2
        } | dict(updates_df.collect())
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=8",
        "batch=9",
        "batch=10",
    }
    assert spark.read.parquet(f"{tmp_path}/batch=5").filter("id = 1").isEmpty()
    assert table.expired_folders() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in range(8)
    ]
