"""Alert rule evaluation over historical logs. A rule fires once its condition has stayed true for its hold duration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.numeric import replace_non_finite_with_null
from holdfast.functions.sql import to_column_map, to_aliased_columns, sql_struct, text
from holdfast.functions.time import MICROS_PER_SECOND, period_index, add_seconds
from holdfast.operators import traffic
from holdfast.operators.frames import create_literal_df, deduplicate_events
from holdfast.operators.running import running
from holdfast.operators.trends import HIGH_CHURN_SHARE, USUAL_CHURN_SHARE

MINUTE, HOUR, DAY = 60, 3600, 86_400
TICK_SECONDS = 15


@dataclass(frozen=True)
class AlertRule:
    """A SQL condition and the number of seconds it must hold before firing. Null is treated as false."""

    name: str
    condition: str
    hold_seconds: int
    severity: str = "warning"

    def describe(self, **fields: str) -> str:
        """Return a SQL struct expression with the rule's settings and any extra ``fields``."""
        return sql_struct(
            rule_name=text(self.name),
            severity=text(self.severity),
            hold=str(self.hold_seconds),
            **fields,
        )


@dataclass(frozen=True)
class WindowCounter:
    """A count of events matching the ``counted`` predicate in a window of ``seconds``, lagged by ``lag_seconds``."""

    seconds: int
    counted: str = "true"
    lag_seconds: int = 0

    def __post_init__(self) -> None:
        if (
            self.seconds <= 0
            or self.seconds % TICK_SECONDS
            or self.lag_seconds % TICK_SECONDS
        ):
            raise ValueError(
                f"A tally must span a whole number of {TICK_SECONDS}-second ticks"
            )


API_COUNTERS = {
    "errors": WindowCounter(traffic.WINDOW_SECONDS, traffic.IS_SERVER_ERROR),
    "timed": WindowCounter(traffic.WINDOW_SECONDS, f"{traffic.DURATION} IS NOT NULL"),
    "slow": WindowCounter(
        traffic.WINDOW_SECONDS, f"{traffic.DURATION} > {traffic.SLOW_MS}"
    ),
    "very_slow": WindowCounter(
        traffic.WINDOW_SECONDS, f"{traffic.DURATION} > {traffic.VERY_SLOW_MS}"
    ),
}

# p95 latency exceeds a threshold exactly when more than 5% of requests do, so no sort is needed.
API_RULES = (
    AlertRule(
        "high_error_rate", f"errors > {traffic.MAX_ERRORS_PER_WINDOW}", 2 * MINUTE
    ),
    AlertRule("high_latency", "20 * slow > timed", 3 * MINUTE),
    AlertRule("very_high_latency", "20 * very_slow > timed", MINUTE, "critical"),
)

PREDICTION_COUNTERS = {
    "in_5_minutes": WindowCounter(5 * MINUTE),
    "in_10_minutes": WindowCounter(10 * MINUTE),
    "in_hour": WindowCounter(HOUR),
    "churners_in_hour": WindowCounter(HOUR, "churn_prediction"),
    "in_day": WindowCounter(DAY),
    "in_day_before": WindowCounter(DAY, lag_seconds=DAY),
}
_HOURLY_CHURN_RATE_EXPR = "try_divide(churners_in_hour, in_hour)"
PREDICTION_RULES = (
    AlertRule("low_traffic", "in_10_minutes < 6", 10 * MINUTE, "info"),
    AlertRule("high_traffic", "in_5_minutes > 3000", 5 * MINUTE),
    AlertRule(
        "volume_shift", f"abs(24 * in_hour - in_day_before) / {DAY} > 0.5D", 30 * MINUTE
    ),
    AlertRule(
        "unusual_share",
        "{} NOT BETWEEN {}D AND {}D".format(
            _HOURLY_CHURN_RATE_EXPR, *USUAL_CHURN_SHARE
        ),
        30 * MINUTE,
    ),
    AlertRule(
        "high_churn_share", f"{_HOURLY_CHURN_RATE_EXPR} > {HIGH_CHURN_SHARE}D", HOUR
    ),
    AlertRule("model_not_used", "in_day = 0", HOUR, "info"),
)

HOST_RULES = (
    AlertRule("host_down", "NOT is_up", MINUTE, "critical"),
    AlertRule("high_cpu", "cpu_pct > 80", 5 * MINUTE),
    AlertRule("high_memory", "memory_pct > 85", 5 * MINUTE),
    AlertRule("low_disk", "disk_pct > 90", 5 * MINUTE, "critical"),
)


def api_alerts(
    request_log: DataFrame, rules: Sequence[AlertRule] = API_RULES
) -> DataFrame:
    """Return the error and latency alerts fired for the scoring endpoints."""
    scoring_requests = deduplicate_events(
        request_log.filter(traffic.IS_SCORING),
        traffic.REQUEST_KEYS,
        ["status_code", "duration_ms"],
    )
    return evaluate_windowed_rules(
        scoring_requests, API_COUNTERS, rules, _get_tick_range(request_log)
    )


def prediction_alerts(
    prediction_log: DataFrame, rules: Sequence[AlertRule] = PREDICTION_RULES
) -> DataFrame:
    """Return the alerts fired for prediction volume and predicted churn rate."""
    return evaluate_windowed_rules(
        prediction_log, PREDICTION_COUNTERS, rules, _get_tick_range(prediction_log)
    )


def _get_tick_range(log: DataFrame) -> range:
    earliest, latest = log.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    tick_micros = TICK_SECONDS * MICROS_PER_SECOND
    return (
        range(0)
        if earliest is None
        else range(-(-earliest // tick_micros), latest // tick_micros + 1)
    )


def evaluate_windowed_rules(
    events: DataFrame,
    counters: Mapping[str, WindowCounter],
    rules: Sequence[AlertRule],
    ticks: range,
) -> DataFrame:
    """Evaluate rules on sliding-window ``counters`` over ``ticks`` and return intervals that meet the hold duration.

    A counter changes only at ticks where events enter or leave its window, so only those ticks are evaluated. After
    the first aggregation, cost depends on the time range rather than the event count or window length.
    """
    deltas = _compute_counter_deltas(events, counters, ticks)
    current_counts = running(
        deltas, [], ["tick"], sums={name: f"{name}_change" for name in counters}
    ).withColumns(
        to_column_map(
            **{
                f"{rule.name}_now": f"({rule.condition}) IS TRUE AND tick < {ticks.stop}"
                for rule in rules
            }
        )
    )
    previous_counts = current_counts.withColumns(
        to_column_map(**{name: f"{name} - {name}_change" for name in counters})
    )
    state_exprs = [
        rule.describe(
            now=f"{rule.name}_now",
            before=f"({rule.condition}) IS TRUE AND tick > {ticks.start}",
        )
        for rule in rules
    ]
    return (
        previous_counts.selectExpr(
            f"tick * {TICK_SECONDS} AS start",
            f"inline(array({', '.join(state_exprs)}))",
        )
        .filter("now <> before")
        .withColumns(
            to_column_map(
                last=f"lead(start) OVER (PARTITION BY rule_name ORDER BY start) - {TICK_SECONDS}"
            )
        )
        .filter("now AND last >= start + hold")
        .selectExpr(
            "rule_name",
            "severity",
            "timestamp_seconds(start) AS pending_at",
            "timestamp_seconds(start + hold) AS fired_at",
            "timestamp_seconds(last) AS last_true_at",
        )
    )


def _compute_counter_deltas(
    events: DataFrame, counters: Mapping[str, WindowCounter], ticks: range
) -> DataFrame:
    """Return ``<counter>_change`` for each tick with a change, plus the first tick and the one after the last."""
    first_tick_expr = (
        period_index("(ts - INTERVAL 1 MICROSECOND)", TICK_SECONDS) + " + 1"
    )
    counts = events.groupBy(*to_aliased_columns(tick=first_tick_expr)).agg(
        *to_aliased_columns(
            **{
                name: f"count_if({counter.counted})"
                for name, counter in counters.items()
            }
        )
    )
    signs = {
        name: {counter.lag_seconds: 1, counter.lag_seconds + counter.seconds: -1}
        for name, counter in counters.items()
    }
    delta_exprs = [
        sql_struct(
            tick=f"tick + {delay // TICK_SECONDS}",
            **{n: f"{n} * {signs[n].get(delay, 0)}" for n in counters},
        )
        for delay in sorted(set().union(*signs.values()))
    ]
    boundary_ticks = create_literal_df(
        events.sparkSession, [(ticks.start,), (ticks.stop,)], "tick bigint"
    )
    return (
        counts.selectExpr(f"inline(array({', '.join(delta_exprs)}))")
        .filter(f"tick < {ticks.stop}")
        .withColumns(to_column_map(tick=f"greatest(tick, {ticks.start})"))
        .unionByName(boundary_ticks, allowMissingColumns=True)
        .groupBy("tick")
        .agg(
            *to_aliased_columns(
                **{f"{name}_change": f"coalesce(sum({name}), 0)" for name in counters}
            )
        )
    )


def host_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = HOST_RULES
) -> DataFrame:
    """Return runs of consecutive samples in which a host breached a rule for at least its hold duration."""
    flags = {rule.name: f"({rule.condition}) IS TRUE" for rule in rules}
    flagged_samples = deduplicate_events(
        replace_non_finite_with_null(samples).withColumns(to_column_map(**flags)),
        ["host_name", "ts"],
        list(flags),
    )

    # Gaps and islands: samples in the same run share a running count of non-breaching samples.
    with_run_ids = running(
        flagged_samples,
        ["host_name"],
        ["ts"],
        sums={f"{name}_run": f"int(NOT {name})" for name in flags},
    )
    state_exprs = [
        rule.describe(run=f"{rule.name}_run", holds=rule.name) for rule in rules
    ]
    breaches = with_run_ids.selectExpr(
        "host_name", "ts", f"inline(array({', '.join(state_exprs)}))"
    ).filter("holds")

    fired_at_expr = f"min(IF(ts >= {add_seconds('pending_at', 'hold')}, ts, NULL))"
    return (
        running(
            breaches,
            ["host_name", "rule_name", "run"],
            ["ts"],
            minima={"pending_at": "ts"},
        )
        .groupBy("host_name", "rule_name", "severity", "pending_at")
        .agg(
            *to_aliased_columns(
                fired_at=fired_at_expr, last_true_at="max(ts)", samples="count(*)"
            )
        )
        .filter("fired_at IS NOT NULL")
    )
