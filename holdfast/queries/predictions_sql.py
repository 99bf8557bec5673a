"""The prediction log queries in DuckDB SQL."""

from itertools import combinations

from holdfast.queries.exploration_sql import histograms
from holdfast.queries.shared_sql import (
    CUSTOMERS,
    FEATURES,
    LOG_DATE,
    MEASURES,
    NUMERIC_FEATURES,
    PARSED_PAYLOADS,
    pearson,
    union,
)

_CHURNER_COUNT = "count(*) FILTER (churn_prediction)"
_AVG_PROBABILITY = "avg(churn_probability) FILTER (isfinite(churn_probability))"
_AVG_CONFIDENCE = "avg(confidence) FILTER (isfinite(confidence))"
_MEANS = f"coalesce({_AVG_PROBABILITY}, 0) AS avg_churn_probability, coalesce({_AVG_CONFIDENCE}, 0) AS avg_confidence"
ROLLUP_AGG_EXPRS = f"""{LOG_DATE} AS log_date, count(*) AS total_predictions, {_CHURNER_COUNT} AS total_churners, {_MEANS},
    count(*) FILTER (risk_level = 'High') AS high_risk, count(*) FILTER (risk_level = 'Medium') AS medium_risk,
    count(*) FILTER (risk_level = 'Low') AS low_risk"""
_LAST_30_DAYS = "(FROM prediction_log WHERE ts >= (SELECT max(ts) - INTERVAL 720 HOURS FROM prediction_log))"

PAGE_SCORES = f"""
    SELECT row_number() OVER (ORDER BY churn_probability DESC, prediction_id) AS position_no, prediction_id,
        count(*) OVER () AS matching_rows, churn_probability, printf('CUST-%03d', position_no) AS customer_ref,
        'Will Churn' AS decision_label, printf('%.1f%%', round(100 * churn_probability, 1)) AS probability_label,
        if(round(balance) < 0, '-$', '$') || format('{{:,}}', abs(round(balance))::BIGINT) AS balance_label
    FROM {PARSED_PAYLOADS} WHERE risk_level = 'High' AND churn_prediction AND churn_probability BETWEEN 0 AND 1
    QUALIFY position_no BETWEEN 21 AND 30"""

LATEST_PREDICTIONS = f"""
    SELECT prediction_id, row_number() OVER (ORDER BY ts DESC, prediction_id DESC)::INT AS recency_rank,
        strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_label, churn_probability, risk_level, geography,
        trunc(age)::BIGINT AS age
    FROM {PARSED_PAYLOADS} QUALIFY recency_rank <= 10"""

_SCORES_BY_GROUP_TEMPLATE = f"""
    SELECT '@' AS dimension, @::VARCHAR AS category, count(*) AS predictions, {_CHURNER_COUNT} AS predicted_churners,
        predicted_churners / predictions AS churn_rate, {_AVG_PROBABILITY} AS avg_churn_probability
    FROM sent WHERE @ IS NOT NULL GROUP BY @"""

SCORES_BY_GROUP = f"""
    WITH sent AS (SELECT *, {LOG_DATE} AS date FROM {PARSED_PAYLOADS}) {union(_SCORES_BY_GROUP_TEMPLATE, ("geography", "gender", "date"))}"""

_SCORES = "(SELECT '' AS column_name, '' AS cohort, churn_probability AS x FROM prediction_log WHERE x BETWEEN 0 AND 1)"

SCORE_HISTOGRAM = (
    f"SELECT * EXCLUDE (column_name, cohort) FROM ({histograms(_SCORES, 20)})"
)

SCORE_CORRELATIONS = f"WITH sent AS (FROM {PARSED_PAYLOADS} WHERE isfinite(churn_probability)) " + union(
    f"SELECT '@' AS feature, count(@) AS pairs, {pearson('@', 'churn_probability')} AS correlation FROM sent",
    NUMERIC_FEATURES,
)

DAILY_METRICS_STREAM = f"SELECT {ROLLUP_AGG_EXPRS} FROM prediction_log GROUP BY 1"

UPSERT_DAILY_METRICS = f"""
    SELECT {ROLLUP_AGG_EXPRS}, max(if(created_at < TIMESTAMPTZ '2025-04-01 12:00:00+00', 1, 2)) AS last_load
    FROM prediction_log GROUP BY 1"""

ROLLUP_RANGE = (
    f"FROM ({DAILY_METRICS_STREAM}) QUALIFY log_date >= max(log_date) OVER () - 30"
)

DAY_METRICS = f"""
    SELECT log_date, count(ts) AS total_predictions, {_CHURNER_COUNT} AS churn_predictions,
        churn_predictions / greatest(total_predictions, 1) AS churn_rate, {_MEANS}
    FROM (
        SELECT unnest(generate_series(min({LOG_DATE}), max({LOG_DATE}), INTERVAL 1 DAY))::DATE AS log_date
        FROM prediction_log)
    LEFT JOIN prediction_log ON log_date = {LOG_DATE} GROUP BY log_date"""

DAILY_TREND = f"""
    SELECT log_date, row_number() OVER (ORDER BY log_date DESC)::INT AS recency_rank, total_predictions,
        total_churners AS churn_predictions, total_churners / total_predictions AS churn_rate, avg_churn_probability
    FROM ({DAILY_METRICS_STREAM}) QUALIFY log_date >= max(log_date) OVER () - 7"""

PERIOD_TREND = f"""
    SELECT {LOG_DATE}::VARCHAR AS period_label, count(*) AS predictions, {_CHURNER_COUNT} AS churners,
        {_AVG_PROBABILITY} AS avg_churn_probability, {_AVG_CONFIDENCE} AS avg_confidence
    FROM {_LAST_30_DAYS} GROUP BY 1
    UNION ALL SELECT 'total', count(*), {_CHURNER_COUNT}, {_MEANS} FROM {_LAST_30_DAYS}"""

RISK_DISTRIBUTION = union(
    f"SELECT '@' AS risk_level, count(*) AS predictions FROM {_LAST_30_DAYS} log WHERE log.risk_level = '@'",
    ("High", "Medium", "Low"),
)

WEEK_OVER_WEEK = f"""
    SELECT log_date, total_churners / total_predictions AS daily_rate,
        avg(daily_rate) OVER (ORDER BY log_date ROWS 6 PRECEDING) AS current_rate,
        coalesce(avg(daily_rate) OVER (ORDER BY log_date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)
            AS previous_rate,
        if(previous_rate = 0, 0, 100 * (current_rate - previous_rate) / previous_rate) AS change_pct,
        (sum(total_predictions) OVER (ORDER BY log_date))::BIGINT AS predictions_to_date,
        (sum(total_churners) OVER (ORDER BY log_date))::BIGINT AS churners_to_date
    FROM ({DAILY_METRICS_STREAM})"""

POSITIVE_SHARE_STREAM = f"""
    SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start, count(*) AS predictions,
        {_CHURNER_COUNT} AS predicted_churners, predicted_churners / predictions AS churn_share,
        churn_share > 0.8 OR churn_share < 0.1 AS is_unusual, churn_share > 0.6 AS is_high
    FROM prediction_log GROUP BY 1"""


def _weekly_psi_sql(feature: str) -> str:
    is_measure = feature in MEASURES
    edges_expr = (
        f"quantile_cont({feature}::DOUBLE, [0.2, 0.4, 0.6, 0.8])"
        if is_measure
        else "count(*)"
    )
    bin_expr = (
        f"list_unique([edge FOR edge IN edges IF edge < {feature}])"
        if is_measure
        else feature
    )
    return f"""(
        WITH cuts AS (SELECT {edges_expr} AS edges FROM c),
        b AS (SELECT {bin_expr} AS bin, count(*) / sum(count(*)) OVER () AS b FROM c, cuts WHERE {feature} NOTNULL
            GROUP BY 1),
        w AS (SELECT week_start, {bin_expr} AS bin, count(*) AS n FROM sent, cuts WHERE {feature} NOTNULL GROUP BY 1, 2),
        weeks AS (SELECT week_start, sum(n)::BIGINT AS value_count FROM w WHERE EXISTS (FROM b) GROUP BY 1)
        SELECT week_start, '{feature}' AS feature, value_count, sum((now - before) * ln(now / before)) AS psi
        FROM (
            SELECT *, greatest(n / value_count, 0.0001) AS now, greatest(b, 0.0001) AS before
            FROM (FROM weeks, (SELECT bin FROM b UNION SELECT bin FROM w))
            LEFT JOIN b USING (bin) LEFT JOIN w USING (week_start, bin))
        GROUP BY ALL)"""


FEATURE_DRIFT = f"""
    WITH c AS {CUSTOMERS}, sent AS (SELECT *, date_trunc('week', {LOG_DATE})::DATE AS week_start FROM {PARSED_PAYLOADS})
    {" UNION ALL ".join(map(_weekly_psi_sql, FEATURES))}"""

CORRELATION_DRIFT = f"WITH c AS {CUSTOMERS}, sent AS {PARSED_PAYLOADS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, *, current_correlation - baseline_correlation AS correlation_change
        FROM (SELECT {pearson(a, b)} AS baseline_correlation FROM c),
            (SELECT {pearson(a, b)} AS current_correlation FROM sent)"""
    for a, b in combinations(sorted(NUMERIC_FEATURES), 2)
)
