"""Streaming aggregates that count each event exactly once, despite late arrival or duplicate delivery.

Deduplicating in the state store would retain every ID indefinitely. Instead, events are stored in a table by date and
time slot, and each micro-batch reads only the affected slots to deduplicate its rows and recompute their windows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.functions.sql import to_aliased_columns
from holdfast.functions.time import period_index, add_seconds
from holdfast.operators import hosts, traffic, trends
from holdfast.plans import logs
from holdfast.session import run_concurrently
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.stores import (
    SLOT_SECONDS,
    DatePartitionedTable,
    KeyedTable,
    TimeSlots,
)
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob

type Aggregate = Callable[[DataFrame], DataFrame]


def daily_metrics(predictions: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that appends incoming predictions to the workspace's prediction log and updates its daily rollup."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        logs.log_predictions(batch_df, workspace)

    return StreamJob(
        workspace,
        "daily_metrics",
        predictions,
        process_batch,
        lambda: logs.daily_metrics(workspace),
    )


def churn_shares(predictions: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job for the hourly share of predicted churners. It does not deduplicate, so state is one row per hour."""
    table = KeyedTable(
        workspace.spark, workspace.path("tables", "churn_shares"), ["window_start"]
    )
    return StreamJob(
        workspace,
        "churn_shares",
        trends.hourly_churn_share(predictions),
        table.upsert,
        table.read,
    )


def event_counters(requests: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that maintains running counts of requests, scoring calls and errors."""
    keys = ["counter_name", "label_1", "label_2", "label_3"]
    events = traffic.get_counter_inputs(requests)
    merge_exprs = {"total": "sum(total)"}
    return _totals(
        workspace,
        "event_counters",
        events,
        traffic.REQUEST_KEYS,
        traffic.event_counters,
        keys,
        merge_exprs,
    )


def error_rates(requests: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that maintains sliding-window request and error rates for the scoring endpoints."""
    return _build_window_job(
        workspace,
        "error_rates",
        traffic.scoring_statuses(requests),
        traffic.sliding_error_rates,
    )


def tail_latencies(requests: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that maintains the p95 scoring latency per window."""
    return _build_window_job(
        workspace,
        "tail_latencies",
        traffic.scoring_durations(requests),
        traffic.tail_latencies,
    )


def resource_alerts(samples: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that maintains one alert per host, gauge and severity."""
    merge_exprs = {
        "raised_at": "min(raised_at)",
        "raised_value": "min_by(raised_value, raised_at)",
        "last_breach_at": "max(last_breach_at)",
        "breaches": "sum(breaches)",
    }
    keys = ["host_name", "gauge", "severity"]
    events = hosts.filter_threshold_breaches(samples)
    return _totals(
        workspace,
        "resource_alerts",
        events,
        hosts.SAMPLE_KEYS,
        hosts.gauge_breaches,
        keys,
        merge_exprs,
    )


def _create_tables(
    workspace: Workspace, name: str, keys: Sequence[str]
) -> tuple[DatePartitionedTable, KeyedTable]:
    event_log = DatePartitionedTable(
        workspace.spark, workspace.path("tables", f"{name}_events")
    )
    return event_log, KeyedTable(workspace.spark, workspace.path("tables", name), keys)


def _build_window_job(
    workspace: Workspace, name: str, requests: DataFrame, aggregate: Aggregate
) -> StreamJob:
    """Build a job that recomputes each window overlapping a time slot with new requests."""
    event_log, table = _create_tables(workspace, name, ["window_start"])
    window_seconds = traffic.WINDOW_SECONDS
    first_slot, last_slot = (
        period_index(add_seconds("window_start", offset), SLOT_SECONDS)
        for offset in (0, window_seconds - 1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_slots = TimeSlots.covering(batch_df)
        if batch_id:
            history_df = event_log.during(batch_slots.widened(window_seconds)).select(
                batch_df.columns
            )
            windows_df = aggregate(batch_df.union(history_df)).filter(
                batch_slots.hold(first_slot) | batch_slots.hold(last_slot)
            )
        else:
            windows_df = aggregate(batch_df)
        append_events = partial(
            event_log.append, batch_df.distinct(), traffic.REQUEST_KEYS, batch_slots
        )
        run_concurrently(
            workspace.spark,
            [append_events, partial(table.upsert, windows_df, batch_id)],
        )

    return StreamJob(workspace, name, requests, process_batch, table.read)


def _totals(
    workspace: Workspace,
    name: str,
    events: DataFrame,
    dedup_keys: Sequence[str],
    aggregate: Aggregate,
    keys: Sequence[str],
    merge_exprs: Mapping[str, str],
) -> StreamJob:
    """Build a job that aggregates previously unseen events and merges them into per-key totals using ``merge_exprs``."""
    event_log, table = _create_tables(workspace, name, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_slots = TimeSlots.covering(batch_df)
        if batch_id:
            history_df = event_log.during(batch_slots).filter(col("batch") < batch_id)
            delta_df = checkpoint_table(
                aggregate(batch_df.join(history_df, list(dedup_keys), "left_anti"))
            )
            totals_df = (
                delta_df.unionByName(table.before(batch_id, delta_df.select(*keys)))
                .groupBy(*keys)
                .agg(*to_aliased_columns(**merge_exprs))
            )
        else:
            totals_df = aggregate(batch_df)
        event_keys_df = (
            batch_df.select(*dedup_keys)
            .distinct()
            .withColumn("batch", lit(batch_id).cast("bigint"))
        )
        append_events = partial(
            event_log.append, event_keys_df, dedup_keys, batch_slots
        )
        run_concurrently(
            workspace.spark, [append_events, partial(table.upsert, totals_df, batch_id)]
        )

    return StreamJob(workspace, name, events, process_batch, table.read)
