"""The monitoring queries in DuckDB SQL. The rate limit is tested against a request-by-request replay instead."""

from holdfast.queries.evaluation_sql import LABELLED_PREDICTIONS
from holdfast.queries.predictions_sql import FEATURE_DRIFT
from holdfast.queries.shared_sql import (
    FEATURES,
    PARSED_PAYLOADS,
    render_per_column,
    metrics,
    union,
)

_REQUESTS = "(SELECT DISTINCT * FROM request_log)"
_SCORING_REQUESTS = f"(FROM {_REQUESTS} WHERE http_method = 'POST' AND endpoint IN ('/predict', '/predict/batch'))"
_SAMPLES = "(SELECT DISTINCT * FROM host_samples)"
_GAUGE_ROWS = f"SELECT host_name, ts, '@' AS gauge, @_pct AS x FROM {_SAMPLES} WHERE isfinite(@_pct)"
_READINGS = f"({union(_GAUGE_ROWS, ('cpu', 'memory', 'disk'))})"

BUCKET_HISTOGRAMS = f"""
    SELECT metric_name, series, coalesce(edge::VARCHAR, '+Inf') AS upper_edge,
        count(*) FILTER (edge IS NULL OR x <= edge) AS cumulative_count, sum(x) AS value_sum
    FROM (
        SELECT 'duration_ms' AS metric_name, http_method || ' ' || endpoint AS series, duration_ms AS x,
            unnest([5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000, NULL]) AS edge
                FROM {_REQUESTS}
        UNION ALL SELECT 'batch_size', 'all', batch_size,
            unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, NULL]) FROM {_REQUESTS})
    WHERE isfinite(x) GROUP BY 1, 2, 3"""

ENDPOINT_LATENCY = f"""
    SELECT http_method, endpoint, coalesce(len(recent), 0) AS request_count, list_avg(recent) AS avg_duration_ms,
        list_min(recent) AS min_duration_ms, list_max(recent) AS max_duration_ms, error_count
    FROM (
        SELECT http_method, endpoint, count(*) FILTER (status_code >= 400) AS error_count,
            (list(duration_ms ORDER BY ts DESC, request_id DESC) FILTER (isfinite(duration_ms)))[:1000] AS recent
        FROM {_REQUESTS} GROUP BY 1, 2)"""


def _replay_alert_rules(
    log_table: str,
    events: str,
    counters: dict[str, tuple[str, int, int]],
    rules: list[tuple],
) -> str:
    """Build SQL that evaluates alert rules every 15 seconds over sliding-window event counts.

    Each counter is ``(predicate, start, end)``, with the window bounds in seconds before the evaluation time.
    """
    count_exprs = ", ".join(
        f"count(*) FILTER ({predicate}) AS {name}_n"
        for name, (predicate, _, _) in counters.items()
    )
    window_sum_exprs = ", ".join(
        f"""coalesce(sum({name}_n) OVER (
            ORDER BY t ROWS BETWEEN {start // 15 - 1} PRECEDING AND {end // 15} PRECEDING), 0) AS {name}"""
        for name, (_, start, end) in counters.items()
    )
    breaches_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS rule_name, '{severity}' AS severity, {pending_seconds} AS held, t FROM ticks WHERE {condition}"
        for name, severity, pending_seconds, condition in rules
    )
    return f"""
        WITH ticks AS (
            SELECT t, {window_sum_exprs} FROM (
                SELECT unnest(range((epoch_us(min(ts)) + 14999999) // 15000000, epoch_us(max(ts)) // 15000000 + 1)) AS t
                FROM {log_table})
            LEFT JOIN (SELECT (epoch_us(ts) + 14999999) // 15000000 AS t, {count_exprs} FROM {events} GROUP BY 1) USING (t))
        SELECT rule_name, severity, to_timestamp(15 * min(t)) AS pending_at,
            to_timestamp(15 * min(t) + held) AS fired_at,
            to_timestamp(15 * max(t)) AS last_true_at
        FROM (SELECT *, t - row_number() OVER (PARTITION BY rule_name ORDER BY t) AS run FROM ({breaches_sql}))
        GROUP BY rule_name, severity, held, run HAVING 15 * (max(t) - min(t)) >= held"""


API_ALERT_RULES = _replay_alert_rules(
    "request_log",
    _SCORING_REQUESTS,
    {
        "errors": ("status_code >= 500", 300, 0),
        "timed": ("isfinite(duration_ms)", 300, 0),
        "within_2s": ("isfinite(duration_ms) AND duration_ms <= 2000", 300, 0),
        "within_5s": ("isfinite(duration_ms) AND duration_ms <= 5000", 300, 0),
    },
    [
        ("high_error_rate", "warning", 120, "errors > 30"),
        ("high_latency", "warning", 180, "100 * within_2s < 95 * timed"),
        ("very_high_latency", "critical", 60, "100 * within_5s < 95 * timed"),
    ],
)

PREDICTION_ALERT_RULES = _replay_alert_rules(
    "prediction_log",
    "prediction_log",
    {
        "n5": ("true", 300, 0),
        "n10": ("true", 600, 0),
        "n60": ("true", 3600, 0),
        "churners": ("churn_prediction", 3600, 0),
        "last_day": ("true", 86400, 0),
        "day_before": ("true", 172800, 86400),
    },
    [
        ("low_traffic", "info", 600, "n10 < 6"),
        ("high_traffic", "warning", 300, "n5 > 3000"),
        ("volume_shift", "warning", 1800, "abs(n60 / 3600 - day_before / 86400) > 0.5"),
        (
            "unusual_share",
            "warning",
            1800,
            "n60 > 0 AND (churners / n60 > 0.8 OR churners / n60 < 0.1)",
        ),
        ("high_churn_share", "warning", 3600, "n60 > 0 AND churners / n60 > 0.6"),
        ("model_not_used", "info", 3600, "last_day = 0"),
    ],
)

HOST_ALERT_RULES = f"""
    WITH judged AS (
        SELECT host_name, ts, rule_name, severity, to_minutes(minutes) AS held, coalesce(holds, false) AS holds
        FROM {_SAMPLES}, LATERAL (VALUES
            ('host_down', 'critical', 1, NOT is_up),
            ('high_cpu', 'warning', 5, isfinite(cpu_pct) AND cpu_pct > 80),
            ('high_memory', 'warning', 5, isfinite(memory_pct) AND memory_pct > 85),
            ('low_disk', 'critical', 5, isfinite(disk_pct) AND disk_pct > 90)) r(rule_name, severity, minutes, holds)),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY host_name, rule_name ORDER BY ts)
            - row_number() OVER (PARTITION BY host_name, rule_name, holds ORDER BY ts) AS run
        FROM judged QUALIFY holds)
    SELECT host_name, rule_name, severity, pending_at, min(ts) FILTER (ts >= pending_at + held) AS fired_at,
        max(ts) AS last_true_at, count(*) AS samples
    FROM (SELECT *, min(ts) OVER (PARTITION BY host_name, rule_name, run) AS pending_at FROM runs)
    GROUP BY 1, 2, 3, 4 HAVING fired_at IS NOT NULL"""

_WEEK = "date_trunc('week', {} AT TIME ZONE 'UTC')::DATE AS week_start"
_ALERT_QUERIES = {
    "api": API_ALERT_RULES,
    "prediction": PREDICTION_ALERT_RULES,
    "host": HOST_ALERT_RULES,
}
_WEEKLY_ALERTS = " ".join(
    f"""FULL JOIN (
        SELECT {_WEEK.format("fired_at")}, count(*) AS {source}_alerts FROM ({query}) GROUP BY 1) USING (week_start)"""
    for source, query in _ALERT_QUERIES.items()
)

WEEKLY_MONITORING_REPORT = f"""
    SELECT week_start, {render_per_column("coalesce(@, 0) AS @", ("predictions", "predicted_churners", "high_risk", "payloads"))},
        missing_value_pct, drift_feature, max_psi, coalesce(cases, 0) AS cases, roc_auc,
        {render_per_column("coalesce(@_alerts, 0) AS @_alerts", _ALERT_QUERIES)}
    FROM (
        SELECT {_WEEK.format("ts")}, count(*) AS predictions, count(*) FILTER (churn_prediction) AS predicted_churners,
            count(*) FILTER (risk_level = 'High') AS high_risk, count(customer_data) AS payloads,
            10 * avg({render_per_column("(@ IS NULL)::INT", FEATURES, " + ")}) FILTER (customer_data NOTNULL) AS missing_value_pct
        FROM {PARSED_PAYLOADS} GROUP BY 1)
    LEFT JOIN (
        SELECT week_start, first(feature ORDER BY psi DESC, feature) AS drift_feature, max(psi) AS max_psi
        FROM ({FEATURE_DRIFT}) GROUP BY 1) USING (week_start)
    LEFT JOIN {metrics(f"(SELECT *, {_WEEK.format('ts')} FROM {LABELLED_PREDICTIONS})", "week_start")} USING (week_start)
    {_WEEKLY_ALERTS}"""

ALERT_EPISODES = """
    WITH calls AS (SELECT DISTINCT * FROM alert_calls),
    applied AS (
        SELECT c.* REPLACE (s.severity AS severity),
            count(*) FILTER (call_type = 'resolve') OVER (
                PARTITION BY c.host_name, c.title, s.severity ORDER BY ts DESC, call_id DESC) AS episode
        FROM calls c JOIN (SELECT DISTINCT severity FROM calls WHERE severity IS NOT NULL) s
            ON c.severity = s.severity OR c.severity IS NULL AND call_type = 'resolve'
        WHERE call_type IN ('create', 'resolve'))
    SELECT first(call_id ORDER BY ts, call_id) AS call_id, host_name, title, severity,
        first(message ORDER BY ts, call_id) AS message, min(ts) AS opened_at,
        max(ts) FILTER (call_type = 'resolve') AS resolved_at, count(*) FILTER (call_type = 'create') - 1 AS suppressed
    FROM applied GROUP BY host_name, title, severity, episode HAVING suppressed >= 0"""

ACTIVE_ALERTS_STREAM = f"""
    SELECT host_name, title, severity, call_id, message, opened_at FROM ({ALERT_EPISODES}) WHERE resolved_at IS NULL"""

APPEND_METRIC_LOG = f"""
    SELECT host_name, ts, gauge || '_pct' AS metric_name, x AS metric_value,
        json_object('host', host_name)::VARCHAR AS tags
    FROM {_READINGS}"""

EVENT_COUNTERS_STREAM = f"""
    SELECT *, count(*) AS total FROM (
        SELECT 'requests' AS counter_name, http_method AS label_1, endpoint AS label_2,
            coalesce(status_code::VARCHAR, 'unknown') AS label_3 FROM {_REQUESTS}
        UNION ALL SELECT 'predictions', if(endpoint = '/predict/batch', 'batch', 'single'),
            coalesce(model_version, 'unknown'), '' FROM {_REQUESTS} WHERE batch_size IS NOT NULL
        UNION ALL SELECT 'errors', error_type, endpoint, '' FROM {_REQUESTS} WHERE error_type IS NOT NULL)
    GROUP BY ALL"""

ERROR_RATE_STREAM = f"""
    SELECT to_timestamp((epoch_us(ts) // 60000000 - back) * 60) AS window_start, count(*) AS requests,
        count(*) FILTER (status_code >= 500) AS errors, requests / 300 AS request_rate, errors / 300 AS error_rate,
        errors > 30 AS breached
    FROM {_SCORING_REQUESTS}, range(5) r(back) GROUP BY 1"""

SYSTEM_ALERT_STREAM = f"""
    SELECT host_name, gauge, if(x < 95, 'warning', 'critical') AS severity, min(ts) AS raised_at,
        arg_min(x, ts) AS raised_value, max(ts) AS last_breach_at, count(*) AS breaches
    FROM {_READINGS} WHERE x > 90 GROUP BY 1, 2, 3"""

HEARTBEAT_GAPS_STREAM = f"""
    SELECT *, (epoch_us(resumed_at) - epoch_us(last_seen_at)) / 1000000 AS silent_seconds
    FROM (
        SELECT host_name, ts AS last_seen_at, lead(ts) OVER (PARTITION BY host_name ORDER BY ts) AS resumed_at
        FROM {_SAMPLES} WHERE is_up)
    WHERE coalesce(resumed_at, (SELECT max(ts) FROM host_samples)) > last_seen_at + INTERVAL 60 SECONDS"""
