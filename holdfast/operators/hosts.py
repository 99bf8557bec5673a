"""Resource threshold breaches, heartbeat gaps and metrics derived from service host samples."""

from pyspark.sql import DataFrame

from holdfast.functions.numeric import replace_non_finite_with_null
from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.functions.time import MICROS_PER_SECOND, period_index, add_seconds
from holdfast.operators.frames import melt, deduplicate_events

SAMPLE_KEYS = ("host_name", "ts")
GAUGES = ("cpu_pct", "memory_pct", "disk_pct")
BREACH_ABOVE_PCT = 90
CRITICAL_FROM_PCT = 95
MAX_HEARTBEAT_GAP_SECONDS = 60


def filter_threshold_breaches(samples: DataFrame) -> DataFrame:
    """Return the keys and gauge values of samples in which any gauge exceeds the breach threshold."""
    return (
        replace_non_finite_with_null(samples)
        .filter(f"greatest({', '.join(GAUGES)}) > {BREACH_ABOVE_PCT}")
        .select(*SAMPLE_KEYS, *GAUGES)
    )


def gauge_breaches(samples: DataFrame) -> DataFrame:
    """Return one alert per host, gauge and severity, with its first and last breach timestamps."""
    return (
        melt(filter_threshold_breaches(samples).distinct(), GAUGES, SAMPLE_KEYS)
        .filter(f"value > {BREACH_ABOVE_PCT}")
        .groupBy(
            "host_name",
            *to_aliased_columns(
                gauge="replace(column_name, '_pct')",
                severity=f"IF(value < {CRITICAL_FROM_PCT}, 'warning', 'critical')",
            ),
        )
        .agg(
            *to_aliased_columns(
                raised_at="min(ts)",
                raised_value="min_by(value, ts)",
                last_breach_at="max(ts)",
                breaches="count(*)",
            )
        )
    )


def gauge_metrics(samples: DataFrame) -> DataFrame:
    """Unpivot finite gauge readings into rows of ``metric_name``, ``metric_value``, ``ts`` and a ``tags`` map."""
    readings = melt(
        replace_non_finite_with_null(deduplicate_events(samples, SAMPLE_KEYS, GAUGES)),
        GAUGES,
        SAMPLE_KEYS,
    ).filter("value IS NOT NULL")
    tags = "map('host', host_name)"
    return readings.selectExpr(
        "column_name AS metric_name", "value AS metric_value", "ts", f"{tags} AS tags"
    )


def alive_spells(
    samples: DataFrame,
    previous_intervals: DataFrame | None = None,
    max_gap_seconds: int = MAX_HEARTBEAT_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each host's heartbeats into uptime intervals from ``first_beat`` to ``last_beat``.

    A gap longer than ``max_gap_seconds`` starts a new interval. ``previous_intervals`` are merged in, so late-arriving
    samples can be added without reprocessing earlier ones.
    """
    # A gap within one period cannot exceed the limit, so pre-aggregate to one row per host and period.
    # This bounds the window's input regardless of how many samples a host sent.
    intervals = (
        samples.filter("is_up")
        .groupBy(
            "host_name", *to_aliased_columns(period=period_index("ts", max_gap_seconds))
        )
        .agg(*to_aliased_columns(first_beat="min(ts)", last_beat="max(ts)"))
        .drop("period")
    )
    if previous_intervals is not None:
        intervals = intervals.unionByName(previous_intervals)
    window_spec = "PARTITION BY host_name ORDER BY first_beat, last_beat"
    previous_end = f"max(last_beat) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.withColumns(
            to_column_map(
                continues=f"first_beat <= {add_seconds(previous_end, max_gap_seconds)}"
            )
        )
        .withColumns(
            to_column_map(
                first_beat=f"max(IF(continues, NULL, first_beat)) OVER ({window_spec})"
            )
        )
        .groupBy("host_name", "first_beat")
        .agg(*to_aliased_columns(last_beat="max(last_beat)"))
    )


def find_heartbeat_gaps(
    intervals: DataFrame,
    now_micros: int,
    max_gap_seconds: int = MAX_HEARTBEAT_GAP_SECONDS,
) -> DataFrame:
    """Return the heartbeat gap after each uptime interval.

    A host's last interval yields an open-ended gap if it ended more than ``max_gap_seconds`` before ``now_micros``.
    """
    resumed_at = "lead(first_beat) OVER (PARTITION BY host_name ORDER BY first_beat)"
    gap_seconds = (
        f"(unix_micros(resumed_at) - unix_micros(last_seen_at)) / {MICROS_PER_SECOND}"
    )
    return (
        intervals.selectExpr(
            "host_name", "last_beat AS last_seen_at", f"{resumed_at} AS resumed_at"
        )
        .filter(
            f"resumed_at IS NOT NULL OR {add_seconds('last_seen_at', max_gap_seconds)} < timestamp_micros({now_micros})"
        )
        .withColumns(to_column_map(silent_seconds=gap_seconds))
    )
