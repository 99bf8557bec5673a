"""Traffic metrics from the scoring service's access log. Duplicate requests are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, window

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import to_aliased_columns, sql_struct, text
from holdfast.operators.frames import top_n_per_group, deduplicate_events
from holdfast.sources.payloads import BATCH_ENDPOINT, SINGLE_ENDPOINT

REQUEST_KEYS = ("request_id", "ts")
ROUTE_KEYS = ("http_method", "endpoint")
IS_SCORING = (
    f"http_method = 'POST' AND endpoint IN ('{SINGLE_ENDPOINT}', '{BATCH_ENDPOINT}')"
)
IS_SERVER_ERROR = "status_code >= 500"
DURATION = finite_or_null("duration_ms")

# Service-level objectives (SLOs) for server errors per second and p95 latency over a five-minute window.
WINDOW_SECONDS = 300
MAX_ERRORS_PER_WINDOW = 30
SLOW_MS = 2000
VERY_SLOW_MS = 5000

DURATION_EDGES = (5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000)
BATCH_SIZE_EDGES = (1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000)


def get_counter_inputs(log_df: DataFrame) -> DataFrame:
    """Select the request columns required by ``event_counters``."""
    return log_df.select(
        *REQUEST_KEYS,
        *ROUTE_KEYS,
        "status_code",
        "batch_size",
        "model_version",
        "error_type",
    )


def scoring_statuses(log_df: DataFrame) -> DataFrame:
    """Return scoring requests with their status codes."""
    return log_df.filter(IS_SCORING).select(*REQUEST_KEYS, *ROUTE_KEYS, "status_code")


def scoring_durations(log_df: DataFrame) -> DataFrame:
    """Return completed scoring requests with their durations."""
    return log_df.filter(f"{IS_SCORING} AND {DURATION} IS NOT NULL").select(
        *REQUEST_KEYS, *ROUTE_KEYS, "duration_ms"
    )


def event_counters(log_df: DataFrame) -> DataFrame:
    """Count requests, scoring calls and errors, grouped by their counter labels."""
    counters = {
        "requests": (
            "true",
            "http_method",
            "endpoint",
            "coalesce(string(status_code), 'unknown')",
        ),
        "predictions": (
            "batch_size IS NOT NULL",
            f"IF(endpoint = '{BATCH_ENDPOINT}', 'batch', 'single')",
            "coalesce(model_version, 'unknown')",
            "''",
        ),
        "errors": ("error_type IS NOT NULL", "error_type", "endpoint", "''"),
    }
    stack_args = ", ".join(
        ", ".join([text(name), *exprs]) for name, exprs in counters.items()
    )
    return (
        get_counter_inputs(log_df)
        .distinct()
        .selectExpr(
            f"stack({len(counters)}, {stack_args}) AS (counter_name, applies, label_1, label_2, label_3)"
        )
        .filter("applies")
        .groupBy("counter_name", "label_1", "label_2", "label_3")
        .agg(*to_aliased_columns(total="count(*)"))
    )


def cumulative_buckets(
    requests: DataFrame, metric: str, series_expr: str, edges: Sequence[int]
) -> DataFrame:
    """Build a cumulative histogram of finite ``metric`` values per ``series_expr`` value. Upper edges are inclusive."""
    buckets = [
        sql_struct(
            upper_edge=f"'{edge}'", cumulative_count=f"count_if(value <= {edge})"
        )
        for edge in edges
    ]
    buckets.append(sql_struct(upper_edge="'+Inf'", cumulative_count="count(*)"))
    return (
        requests.selectExpr(
            f"{series_expr} AS series", f"double({finite_or_null(metric)}) AS value"
        )
        .filter("value IS NOT NULL")
        .groupBy("series")
        .agg(
            *to_aliased_columns(
                buckets=f"array({', '.join(buckets)})", value_sum="sum(value)"
            )
        )
        .selectExpr(
            f"{text(metric)} AS metric_name", "series", "inline(buckets)", "value_sum"
        )
    )


def request_histograms(log_df: DataFrame) -> DataFrame:
    """Build cumulative histograms of per-route latency and overall batch size."""
    durations_df = deduplicate_events(
        log_df, ["request_id"], [*ROUTE_KEYS, "duration_ms"]
    )
    batch_sizes_df = deduplicate_events(log_df, ["request_id"], ["batch_size"])
    latency_buckets_df = cumulative_buckets(
        durations_df,
        "duration_ms",
        "concat(http_method, ' ', endpoint)",
        DURATION_EDGES,
    )
    return latency_buckets_df.unionByName(
        cumulative_buckets(batch_sizes_df, "batch_size", "'all'", BATCH_SIZE_EDGES)
    )


def route_performance(log_df: DataFrame, max_requests: int = 1000) -> DataFrame:
    """Compute per-route latency over the latest ``max_requests`` completed requests, and errors over all requests."""
    durations_df = deduplicate_events(
        log_df.filter(f"{DURATION} IS NOT NULL"),
        REQUEST_KEYS,
        [*ROUTE_KEYS, "duration_ms"],
    )
    latency_exprs = {
        f"{statistic}_duration_ms": f"{statistic}(duration_ms)"
        for statistic in ("avg", "min", "max")
    }
    latency_df = (
        top_n_per_group(
            durations_df, ROUTE_KEYS, [desc("ts"), desc("request_id")], max_requests
        )
        .groupBy(*ROUTE_KEYS)
        .agg(*to_aliased_columns(request_count="count(*)", **latency_exprs))
    )
    errors_df = log_df.groupBy(*ROUTE_KEYS).agg(
        *to_aliased_columns(
            error_count="count(DISTINCT IF(status_code >= 400, request_id, NULL))"
        )
    )
    joined_df = errors_df.join(latency_df, list(ROUTE_KEYS), "left").fillna(
        0, "request_count"
    )
    return joined_df.select(*ROUTE_KEYS, "request_count", *latency_exprs, "error_count")


def sliding_error_rates(log_df: DataFrame) -> DataFrame:
    """Compute scoring request and server error rates over five-minute windows that slide every minute."""
    return (
        scoring_statuses(log_df)
        .distinct()
        .groupBy(window("ts", f"{WINDOW_SECONDS} seconds", "1 minute"))
        .agg(
            *to_aliased_columns(
                requests="count(*)", errors=f"count_if({IS_SERVER_ERROR})"
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "requests",
            "errors",
            f"requests / {WINDOW_SECONDS} AS request_rate",
            f"errors / {WINDOW_SECONDS} AS error_rate",
            f"errors > {MAX_ERRORS_PER_WINDOW} AS breached",
        )
    )


def tail_latencies(log_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate p95 scoring latency and its severity for each five-minute tumbling window."""
    severity_expr = f"CASE WHEN p95_ms > {VERY_SLOW_MS} THEN 'critical' WHEN p95_ms > {SLOW_MS} THEN 'warning' ELSE 'ok' END"
    return (
        scoring_durations(log_df)
        .distinct()
        .groupBy(window("ts", f"{WINDOW_SECONDS} seconds"))
        .agg(
            *to_aliased_columns(
                requests="count(*)",
                p95_ms=f"percentile_approx(duration_ms, 0.95, {accuracy})",
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "requests",
            "p95_ms",
            f"{severity_expr} AS severity",
        )
    )
