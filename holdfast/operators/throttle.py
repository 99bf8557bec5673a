"""Simulate a sliding-window rate limiter over the access log.

Throttled requests do not count towards the limit, so each decision depends on earlier decisions and cannot be expressed
as a window function. The sequential work is minimized as follows:

* A request can be throttled only if its fixed time period or the previous one contains more than half the limit. An
  aggregation finds these periods and groups them with adjacent periods into bursts. All other requests are admitted
  without simulation.
* Bursts are independent, so they are simulated in parallel, even for the same client.
* Each burst is aggregated to one row per timestamp, and long bursts are split into slices of bounded size. Requests
  admitted in the last period of a slice are carried over as the initial state of the next slice.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.functions.time import MICROS_PER_SECOND, period_index
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import checkpoint_table
from holdfast.sources.workspace import Workspace

EXEMPT_PREFIX = "/health"

_WHITE_SPACE = text(" \t\n\r\f\v")
_CLIENT_ID = f"""CASE
    WHEN api_key <> '' THEN concat('api_key:', api_key)
    WHEN forwarded_for <> '' THEN concat('ip:', btrim(substring_index(forwarded_for, ',', 1), {_WHITE_SPACE}))
    ELSE concat('ip:', coalesce(client_host, 'unknown'))
END"""
_SLICE_KEYS = ("client_id", "burst", "slice")


@dataclass(frozen=True)
class RateLimit:
    """A per-client limit of ``requests`` admitted requests in any sliding window of ``seconds`` seconds.

    ``slice_instants`` is the approximate maximum number of distinct timestamps simulated per task.
    """

    requests: int = 100
    seconds: int = 60
    slice_instants: int = 4_000_000


def get_rate_limit_requests(log_df: DataFrame) -> DataFrame:
    """Return the ID, client and timestamp of requests subject to the rate limit. The result may contain duplicates."""
    non_exempt_df = log_df.filter(f"NOT startswith(endpoint, {text(EXEMPT_PREFIX)})")
    return non_exempt_df.selectExpr("request_id", f"{_CLIENT_ID} AS client_id", "ts")


def summarize_throttling_by_client(
    requests: DataFrame, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Return each client's admitted and throttled request counts, and its first and last throttled timestamps."""
    throttle_stats_df = (
        _find_throttled_timestamps(requests, limit)
        .groupBy("client_id")
        .agg(
            *to_aliased_columns(
                refused="sum(arrived - admitted)",
                first_refused_at="min(ts)",
                last_refused_at="max(ts)",
            )
        )
    )
    return (
        requests.groupBy("client_id")
        .agg(*to_aliased_columns(requests="count(DISTINCT request_id)"))
        .join(throttle_stats_df, "client_id", "left")
        .fillna(0, "refused")
        .selectExpr(
            "client_id",
            "requests",
            "requests - refused AS admitted",
            *throttle_stats_df.columns[1:],
        )
    )


def refused_requests(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Return the throttled requests. Requests with the same timestamp are admitted in ascending ID order."""
    throttled_timestamps_df = broadcast_if_small(
        _find_throttled_timestamps(requests, limit)
    )
    candidates_df = requests.join(
        throttled_timestamps_df, ["client_id", "ts"]
    ).distinct()
    admitted_df = (
        candidates_df.filter("admitted > 0").withColumns(
            to_column_map(
                place="row_number() OVER (PARTITION BY client_id, ts ORDER BY request_id)"
            )
        )
        # The literal bound lets each task drop excess rows for a skewed timestamp before the shuffle.
        .filter(f"place <= {limit.requests} AND place <= admitted")
    )
    return candidates_df.join(
        admitted_df.select("request_id"), "request_id", "left_anti"
    ).select(requests.columns)


def _find_burst_periods(requests: DataFrame, limit: RateLimit) -> DataFrame:
    """Return the time periods to simulate for each client, with their ``burst`` and ``slice`` IDs.

    No request is throttled in the first period of a burst. The window functions run over one row per period, so
    partition size is bounded by the log's time range regardless of client skew.
    """
    burst_partition = "PARTITION BY client_id, burst"
    preceding_count_expr = (
        f"sum(instants) OVER ({burst_partition} ORDER BY period) - instants"
    )
    return (
        requests.groupBy(
            "client_id", *to_aliased_columns(middle=period_index("ts", limit.seconds))
        )
        .agg(
            *to_aliased_columns(
                arrived="count(*)", instants="approx_count_distinct(ts, 0.25)"
            )
        )
        .filter(f"2 * arrived > {limit.requests}")
        .withColumns(to_column_map(period="explode(sequence(middle - 1, middle + 1))"))
        .repartition("client_id")
        .groupBy("client_id", "period")
        .agg(*to_aliased_columns(instants="max(IF(period = middle, instants, 0))"))
        .withColumns(
            to_column_map(
                burst="period - row_number() OVER (PARTITION BY client_id ORDER BY period)"
            )
        )
        .withColumns(
            to_column_map(part=f"({preceding_count_expr}) DIV {limit.slice_instants}")
        )
        .withColumns(
            to_column_map(slice=f"dense_rank() OVER ({burst_partition} ORDER BY part)")
        )
        .select(*_SLICE_KEYS, "period")
    )


def _find_throttled_timestamps(requests: DataFrame, limit: RateLimit) -> DataFrame:
    """Return each client's timestamps where the ``arrived`` count exceeds the ``admitted`` count."""
    periods_df = checkpoint_table(_find_burst_periods(requests, limit))
    arrivals_df = (
        requests.withColumns(to_column_map(period=period_index("ts", limit.seconds)))
        .join(broadcast_if_small(periods_df), ["client_id", "period"])
        .groupBy(*_SLICE_KEYS, "period", *to_aliased_columns(micros="unix_micros(ts)"))
        .agg(*to_aliased_columns(arrived="count(DISTINCT request_id)"))
    )
    num_slices = periods_df.selectExpr("max(slice)").first()[0] or 1
    if num_slices > 1:
        # Partition by slice so that each iteration reads only its own partition.
        path = Workspace.fresh(requests.sparkSession, "bursts").root
        arrivals_df.write.parquet(path, partitionBy="slice")
        arrivals_df = (
            requests.sparkSession.read.schema(arrivals_df.schema)
            .parquet(path)
            .select(arrivals_df.columns)
        )

    def simulate_slice(group: pa.Table) -> pa.Table:
        group = group.sort_by("micros")
        admitted_counts = _count_admitted_requests(
            group["micros"].to_numpy(), group["arrived"].to_numpy(), limit
        )
        return group.append_column("admitted", pa.array(admitted_counts))

    schema = arrivals_df.withColumns(to_column_map(admitted="bigint(NULL)")).schema
    slice_results = []
    for slice_id in range(1, num_slices + 1):
        slice_df = arrivals_df.filter(f"slice = {slice_id}")
        if slice_results:
            previous_period_df = (
                periods_df.filter(f"slice = {slice_id}")
                .groupBy(*_SLICE_KEYS)
                .agg(*to_aliased_columns(period="min(period) - 1"))
            )
            carryover_df = (
                slice_results[-1]
                .filter("admitted > 0")
                .drop("slice")
                .join(previous_period_df, ["client_id", "burst", "period"])
            )
            slice_df = slice_df.unionByName(
                carryover_df.drop("arrived").withColumnRenamed("admitted", "arrived")
            )
        slice_results.append(
            checkpoint_table(
                slice_df.groupBy(*_SLICE_KEYS).applyInArrow(simulate_slice, schema)
            )
        )
    throttled_df = reduce(DataFrame.union, slice_results).filter("admitted < arrived")
    return throttled_df.selectExpr(
        "client_id", "timestamp_micros(micros) AS ts", "arrived", "admitted"
    )


def _count_admitted_requests(
    ts_micros: np.ndarray, arrival_counts: np.ndarray, limit: RateLimit
) -> np.ndarray:
    """Count the requests admitted at each timestamp, given ascending timestamps and a full initial quota.

    The quota is modelled as an array of permits. Each permit is released just over one window after it is acquired,
    and is reassigned to the first request from then on that has no earlier permit. This lets each iteration compute a
    full quota of admissions in one vectorized step.
    """
    request_offsets = np.concatenate([[0], np.cumsum(arrival_counts)])
    permits = np.arange(limit.requests)
    admitted_counts = np.zeros_like(arrival_counts)
    request_indices = permits
    while request_indices[0] < request_offsets[-1]:
        ts_indices = (
            np.searchsorted(
                request_offsets,
                request_indices[request_indices < request_offsets[-1]],
                side="right",
            )
            - 1
        )
        np.add.at(admitted_counts, ts_indices, 1)
        if len(ts_indices) < limit.requests:
            break
        release_indices = np.searchsorted(
            ts_micros,
            ts_micros[ts_indices] + limit.seconds * MICROS_PER_SECOND,
            side="right",
        )
        request_indices = (
            np.maximum.accumulate(
                np.maximum(
                    request_offsets[release_indices] - permits, request_indices[-1] + 1
                )
            )
            + permits
        )
    return admitted_counts
