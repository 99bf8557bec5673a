"""Streaming jobs that revise their results when late data closes a gap, resolves an alert or exhausts a rate limit.

Spark's streaming operators cannot retract rows, and per-key state would send a hot key to a single task. These jobs
keep their state in tables instead. Each micro-batch recomputes the affected keys with the batch operators and replaces
their rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.functions.time import period_index, add_seconds
from holdfast.operators import alerts, hosts, throttle
from holdfast.operators.joins import salted_join
from holdfast.sources import storage
from holdfast.sources.stores import (
    SLOT,
    DatePartitionedTable,
    KeyedTable,
    TimeSlots,
    with_time_slot,
)
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob

LOOKAHEAD_GROWTH_FACTOR = 8


def _create_keyed_table(
    workspace: Workspace, name: str, keys: Sequence[str]
) -> KeyedTable:
    return KeyedTable(workspace.spark, workspace.path("tables", name), keys)


def heartbeat_gaps(
    samples: DataFrame,
    workspace: Workspace,
    max_gap_seconds: int = hosts.MAX_HEARTBEAT_GAP_SECONDS,
) -> StreamJob:
    """Build a job that tracks heartbeat gaps per host. Its state holds uptime intervals rather than raw samples."""
    uptime_table = _create_keyed_table(
        workspace, "alive_spells", ["host_name", "first_beat", "last_beat"]
    )
    gaps_table = _create_keyed_table(
        workspace, "heartbeat_gaps", ["host_name", "last_seen_at"]
    )

    def get_clock_path(batch_id: int) -> str:
        return workspace.path("progress", "heartbeat_clock", f"{batch_id % 2}.json")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_ts = (
            storage.read_json(workspace.spark, get_clock_path(batch_id - 1))
            if batch_id
            else None
        )
        batch_max_ts = batch_df.selectExpr("unix_micros(max(ts))").first()[0]
        max_ts = max(
            (
                micros
                for micros in (previous_max_ts, batch_max_ts)
                if micros is not None
            ),
            default=None,
        )

        affected_hosts = batch_df.select("host_name")
        if previous_max_ts is not None:
            # Hosts that were alive in the previous batch may have timed out without appearing in this one.
            alive_hosts = uptime_table.read(batch_id - 1).filter(
                f"last_beat >= {add_seconds(f'timestamp_micros({previous_max_ts})', -max_gap_seconds)}"
            )
            affected_hosts = affected_hosts.union(alive_hosts.select("host_name"))
        affected_hosts = storage.checkpoint_table(affected_hosts.distinct())

        previous_uptime = uptime_table.before(batch_id, affected_hosts)
        merged_uptime = storage.checkpoint_table(
            hosts.alive_spells(batch_df, previous_uptime, max_gap_seconds)
        )
        uptime_table.upsert(merged_uptime, batch_id, replacing=previous_uptime)
        gaps_table.upsert(
            hosts.find_heartbeat_gaps(merged_uptime, max_ts or 0, max_gap_seconds),
            batch_id,
            replacing=gaps_table.before(batch_id, affected_hosts),
        )
        storage.write_json(workspace.spark, get_clock_path(batch_id), max_ts)

    return StreamJob(
        workspace,
        "heartbeat_gaps",
        samples.select(*hosts.SAMPLE_KEYS, "is_up"),
        process_batch,
        gaps_table.read,
    )


def open_alerts(calls: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that tracks open alerts. Its state holds the latest resolve calls and any later create calls."""
    calls_table = _create_keyed_table(
        workspace, "live_alert_calls", [*alerts.SUBJECT_KEY_COLUMNS, "call_id"]
    )
    alerts_table = _create_keyed_table(
        workspace, "open_alerts", alerts.ALERT_KEY_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = batch_df.select(*alerts.SUBJECT_KEY_COLUMNS).distinct()
        previous_calls = calls_table.before(batch_id, affected_keys)
        compacted_calls = storage.checkpoint_table(
            alerts.compact_calls(
                batch_df
                if previous_calls is None
                else batch_df.unionByName(previous_calls)
            )
        )
        calls_table.upsert(compacted_calls, batch_id, replacing=previous_calls)
        alerts_table.upsert(
            alerts.open_alerts(compacted_calls),
            batch_id,
            replacing=alerts_table.before(batch_id, affected_keys),
        )

    return StreamJob(workspace, "open_alerts", calls, process_batch, alerts_table.read)


def throttled_requests(
    request_log: DataFrame,
    workspace: Workspace,
    limit: throttle.RateLimit = throttle.RateLimit(),
) -> StreamJob:
    """Build a job that tracks the requests rejected by the rate limit.

    Each decision depends only on the requests admitted in the preceding minute. A client's requests are therefore
    replayed for the periods with new requests, and for later periods until the decisions stop changing. That takes one
    extra period unless a late request lands in a burst. Only the matching time slots of the request history and the
    rejected requests are read.
    """
    history_table = DatePartitionedTable(
        workspace.spark, workspace.path("tables", "limited_requests")
    )
    rejected_table = _create_keyed_table(
        workspace, "refused_requests", [SLOT, "request_id"]
    )
    period_column = to_column_map(period=period_index("ts", limit.seconds))

    def join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
        return salted_join(
            df.withColumns(period_column), periods.drop("ts"), ["client_id", "period"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_df.distinct(), ["request_id"])
        if not batch_id:
            rejected_table.upsert(
                with_time_slot(throttle.refused_requests(batch_df, limit)), batch_id
            )
            return

        affected_periods = (
            batch_df.withColumns(period_column)
            .selectExpr("client_id", "period", "1L AS reach")
            .distinct()
        )
        while True:
            periods = storage.checkpoint_table(
                _get_periods_to_replay(affected_periods, limit)
            )
            slots = TimeSlots.covering(periods, after=limit.seconds - 1)
            previous_rejections = storage.checkpoint_table(
                join_periods(
                    rejected_table.read(batch_id - 1).filter(slots.hold()), periods
                )
            )
            lookback_rejections = previous_rejections.filter("is_lead_in").select(
                "request_id"
            )
            replay_df = join_periods(history_table.during(slots), periods).join(
                lookback_rejections, "request_id", "left_anti"
            )
            requests = storage.checkpoint_table(replay_df.select(batch_df.columns))
            revised_rejections = storage.checkpoint_table(
                with_time_slot(throttle.refused_requests(requests, limit))
            )

            last_period_rejections = previous_rejections.unionByName(
                join_periods(revised_rejections, periods)
            ).filter("is_last")
            changed_decisions = (
                last_period_rejections.groupBy("client_id", "request_id")
                .count()
                .filter("count = 1")
            )
            if changed_decisions.isEmpty():
                rejected_table.upsert(
                    revised_rejections,
                    batch_id,
                    replacing=previous_rejections.filter("NOT is_lead_in").select(
                        revised_rejections.columns
                    ),
                )
                return
            clients_to_extend = changed_decisions.selectExpr(
                "client_id", f"{LOOKAHEAD_GROWTH_FACTOR} AS growth"
            ).distinct()
            extended_periods = affected_periods.join(
                clients_to_extend, "client_id", "left"
            ).withColumns(to_column_map(reach="reach * nvl(growth, 1)"))
            affected_periods = storage.checkpoint_table(extended_periods.drop("growth"))

    rate_limit_requests = throttle.get_rate_limit_requests(request_log)
    return StreamJob(
        workspace,
        "refused_requests",
        rate_limit_requests,
        process_batch,
        lambda: rejected_table.read().drop(SLOT),
    )


def _get_periods_to_replay(
    affected_periods: DataFrame, limit: throttle.RateLimit
) -> DataFrame:
    """Expand each client's affected periods with one lookback period and ``reach`` lookahead periods."""
    return (
        affected_periods.selectExpr("*", "explode(sequence(-1L, reach)) AS step")
        .groupBy("client_id", *to_aliased_columns(replayed="period + step"))
        .agg(
            *to_aliased_columns(
                is_lead_in="max(step) < 0",
                is_last="max(step) > 0 AND bool_and(step IN (-1, reach))",
            )
        )
        .withColumnRenamed("replayed", "period")
        .withColumns(to_column_map(ts=f"timestamp_seconds(period * {limit.seconds})"))
    )
