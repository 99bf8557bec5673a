"""The scoring queries in DuckDB SQL."""

from holdfast.queries.ingestion_sql import COERCE_UPLOADS
from holdfast.queries.predictions_sql import ROLLUP_AGG_EXPRS
from holdfast.queries.shared_sql import (
    IS_VALID,
    RISK_LEVEL,
    render_per_column,
    json_features,
    with_scores,
)

_RISK_AND_CONFIDENCE = f"{RISK_LEVEL} AS risk_level, 2 * abs(p - 0.5) AS confidence"
_PREDICTION_COLUMNS = (
    f"p AS churn_probability, p >= 0.7 AS churn_prediction, {_RISK_AND_CONFIDENCE}"
)
_SUMMARY_AGGREGATES = """count(*) AS batch_size, model_version, count(*) FILTER (p >= 0.7) AS predicted_churners,
    avg((p >= 0.7)::INT) AS churn_rate, avg(p) AS avg_churn_probability, count(*) FILTER (p >= 0.7) AS high_risk,
    count(*) FILTER (p >= 0.3 AND p < 0.7) AS medium_risk, count(*) FILTER (p < 0.3) AS low_risk"""

SCORE_CUSTOMERS = f"""
    SELECT record_id, {_PREDICTION_COLUMNS}, 0.7::DOUBLE AS threshold_used, model_version
    FROM {with_scores(f"(FROM bank_customers WHERE {IS_VALID})")}"""

_SCORED_UPLOADS = with_scores(
    f"(FROM ({COERCE_UPLOADS}) QUALIFY bool_and({IS_VALID}) OVER (PARTITION BY upload_id))"
)

SCORE_UPLOADS_TO_CSV = f"""
    SELECT upload_id, line_no, printf('CUST-%03d', line_no) AS customer_ref, credit_score, geography, gender, age,
        tenure,
        balance, num_of_products, {render_per_column("if(@ = 1, 'Yes', 'No') AS @", ("has_cr_card", "is_active_member"))},
        estimated_salary, p AS churn_probability, if(p >= 0.7, 'Churn', 'Stay') AS churn_prediction, {_RISK_AND_CONFIDENCE}
    FROM {_SCORED_UPLOADS}"""

UPLOAD_SCORE_SUMMARY = (
    f"SELECT upload_id, {_SUMMARY_AGGREGATES} FROM {_SCORED_UPLOADS} GROUP BY ALL"
)

_INTEGER_CHECK = render_per_column(
    "@ = floor(@)", ("credit_score", "age", "tenure", "num_of_products"), " AND "
)
_SCORED_REQUESTS = with_scores(
    f"""(
    SELECT request_id, ts, endpoint, item_no, {json_features("item")}
    FROM (
        SELECT request_id, ts, endpoint, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_no
        FROM (
            SELECT *, CASE WHEN NOT json_valid(body) THEN NULL WHEN endpoint = '/predict' THEN [body::JSON]
                WHEN endpoint = '/predict/batch' THEN json_extract(body, '$.customers[*]') END AS items
            FROM (SELECT DISTINCT * FROM score_requests)))
    QUALIFY bool_and({IS_VALID} AND {_INTEGER_CHECK}) OVER (PARTITION BY request_id))"""
)

SCORE_REQUEST_STREAM = f"""
    SELECT request_id, item_no, ts, if(endpoint = '/predict', 'single', 'batch') AS prediction_type, {_PREDICTION_COLUMNS},
        model_version
    FROM {_SCORED_REQUESTS}"""

_SCORE_COLUMNS = "ts, churn_probability, churn_prediction, risk_level, confidence"

SCORE_AND_ROLL_UP_STREAM = f"""
    SELECT log_date, total_predictions, served_predictions, total_churners,
        total_churners / total_predictions AS churn_rate, avg_churn_probability, avg_confidence, high_risk, medium_risk,
        low_risk
    FROM (
        SELECT {ROLLUP_AGG_EXPRS}, count(request_id) AS served_predictions
        FROM (SELECT {_SCORE_COLUMNS}, request_id FROM ({SCORE_REQUEST_STREAM}) UNION ALL BY NAME FROM prediction_log)
        GROUP BY 1)"""

LOG_SCORED_BATCHES = f"""
    SELECT request_id AS batch_id, ts, {_SUMMARY_AGGREGATES} FROM {_SCORED_REQUESTS} WHERE endpoint = '/predict/batch' GROUP BY ALL"""

CAMPAIGN_TARGETS = f"""
    WITH newest AS (
        FROM bank_customers WHERE customer_id IS NOT NULL AND {IS_VALID}
        QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id))
    SELECT customer_id, (row_number() OVER riskiest)::INT AS target_rank, p AS churn_probability,
        if(exited = 1, 250, -50)::BIGINT AS net_value, (sum(net_value) OVER riskiest)::BIGINT AS cumulative_net_value
    FROM {with_scores("newest")} WINDOW riskiest AS (ORDER BY p DESC, customer_id) QUALIFY target_rank <= 500"""
