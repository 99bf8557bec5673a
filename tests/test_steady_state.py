"""Test that streaming results stay exact and scans stay bounded over many micro-batches with late and duplicate rows."""

import json

import pytest
from pyspark.sql import DataFrame

from holdfast.customers import FEATURES, SOURCE_HEADERS
from holdfast.models.linear import load_model
from holdfast.operators import throttle, traffic, trends
from holdfast.plans import logs
from holdfast.sources.stores import DatePartitionedTable
from holdfast.sources.tables import read_table
from holdfast.streaming import aggregates, revisions
from holdfast.streaming.serving import scoring_service
from tests.support import BASE_CUSTOMER, assert_results_equal, at, frame

BATCHES = 20
ROWS_PER_BATCH = 60
EVENT_INTERVAL_SECONDS = 20
RATE_LIMIT = throttle.RateLimit(2, 60)


def make_micro_batches(make_event) -> list[list[dict]]:
    """Build same-day micro-batches, adding a row delayed by two batches and a duplicate to all but the first two."""
    events = [
        make_event(number) | {"ts": at(number * EVENT_INTERVAL_SECONDS)}
        for number in range(BATCHES * ROWS_PER_BATCH)
    ]
    batches = [
        events[start : start + ROWS_PER_BATCH]
        for start in range(0, len(events), ROWS_PER_BATCH)
    ]
    for batch_id in range(2, BATCHES):
        batches[batch_id] += [
            batches[batch_id - 2].pop(30),
            batches[batch_id // 2 - 1][10],
        ]
    return batches


def logged_request(number: int) -> dict:
    route = {
        "http_method": "POST",
        "endpoint": "/predict",
        "client_host": f"peer {number // 8}",
    }
    return {
        "request_id": number,
        "status_code": 500 if number % 7 == 0 else 200,
        **route,
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def feed(spark, workspace, monkeypatch):
    """Write each micro-batch and assert that the number of rows scanned stays bounded as history grows."""
    scan_counts = []
    original_during = DatePartitionedTable.during

    def during_spy(table: DatePartitionedTable, slots) -> DataFrame:
        scan_counts[-1].append(count_scanned_rows(original_during(table, slots)))
        return original_during(table, slots)

    def run_batches(
        make_job, table: str, batches: list[list[dict]]
    ) -> tuple[DataFrame, DataFrame]:
        for batch_id, rows in enumerate(batches):
            scan_counts.append([])
            job = make_job(frame(spark, table, rows), workspace)
            job.store(job.rows, batch_id)
        totals = list(map(sum, scan_counts))
        assert (
            0
            < max(totals[-5:])
            <= 1.1 * max(totals[5:10])
            < BATCHES * ROWS_PER_BATCH / 3
        )
        return job.read(), frame(
            spark, table, [row for rows in batches for row in rows]
        )

    monkeypatch.setattr(DatePartitionedTable, "during", during_spy)
    return run_batches


@pytest.mark.parametrize(
    ("monitor", "at_once"),
    [
        (aggregates.error_rates, traffic.sliding_error_rates),
        (aggregates.event_counters, traffic.event_counters),
    ],
)
def test_aggregates(feed, monitor, at_once):
    streamed, log = feed(monitor, "request_log", make_micro_batches(logged_request))
    assert_results_equal(streamed, at_once(log))


def test_rate_limit(feed):
    def make_job(df, workspace):
        return revisions.throttled_requests(df, workspace, RATE_LIMIT)

    streamed, log = feed(make_job, "request_log", make_micro_batches(logged_request))
    assert not streamed.isEmpty()
    assert_results_equal(
        streamed,
        throttle.refused_requests(throttle.get_rate_limit_requests(log), RATE_LIMIT),
    )


def test_scoring_service_updates_daily_rollup(spark, small_dir, workspace, feed):
    model = load_model(read_table(spark, small_dir, "model_terms"))
    body = json.dumps(
        {SOURCE_HEADERS[feature]: BASE_CUSTOMER[feature] for feature in FEATURES}
    )
    batches = make_micro_batches(
        lambda number: {
            "request_id": f"r{number}",
            "endpoint": "/predict",
            "body": body,
        }
    )
    log, _ = feed(
        lambda df, workspace: scoring_service(df, workspace, model),
        "score_requests",
        batches,
    )
    expected_rollup = trends.daily_rollup(log)
    assert expected_rollup.first().total_predictions == BATCHES * ROWS_PER_BATCH
    assert_results_equal(
        logs.daily_metrics(workspace).select(expected_rollup.columns), expected_rollup
    )
