"""The evaluation queries in DuckDB SQL."""

from holdfast.queries.shared_sql import (
    COMPLETE_CUSTOMERS,
    IS_VALID,
    render_per_column,
    metrics,
    with_scores,
    union,
)

LABELLED_PREDICTIONS = """(
    SELECT model_version, ts, churn_probability AS p, exited
    FROM prediction_log JOIN (
        SELECT customer_id, arg_max(exited, record_id) AS exited FROM bank_customers WHERE exited IN (0, 1) GROUP BY 1
    ) USING (customer_id)
    WHERE model_version IS NOT NULL AND churn_probability BETWEEN 0 AND 1)"""
_COMPLETE_LABELLED = f"(FROM {COMPLETE_CUSTOMERS} WHERE exited IN (0, 1))"
_GRADE = (
    "if(@_score >= 0.7, 'excellent', if(@_score >= 0.5, 'good', 'poor')) AS @_grade"
)
_STATISTICS = ("mean", "min", "max")

EVALUATE_SAVED_MODELS = f"""
    WITH cases AS {with_scores(_COMPLETE_LABELLED, "true")}
    SELECT model_version, tp, fp, fn, tn, accuracy, precision_score, recall_score, f1_score,
        coalesce(tn / nullif(tn + fp, 0), 0) AS specificity, ranges.* EXCLUDE (model_version),
        CASE WHEN accuracy >= 0.8 THEN 'excellent' WHEN accuracy >= 0.7 THEN 'good' WHEN accuracy >= 0.6 THEN 'fair'
            ELSE 'poor' END AS accuracy_grade,
        {render_per_column(_GRADE, ("precision", "recall"))}
    FROM {metrics("cases", "model_version")} JOIN (
        SELECT model_version, {render_per_column("@(p) FILTER (exited = 1) AS churner_@", _STATISTICS)},
            {render_per_column("@(p) FILTER (exited = 0) AS stayer_@", _STATISTICS)}
        FROM cases GROUP BY 1) ranges USING (model_version)"""

MODEL_LEADERBOARD = f"""
    SELECT * EXCLUDE (tp, fp, fn, tn),
        row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_version)::INT AS auc_rank
    FROM {metrics(LABELLED_PREDICTIONS, "model_version")}"""

ROC_PR_CURVES = f"""
    SELECT model_version, row_number() OVER down AS point_no, p AS threshold,
        (sum(sum(exited)) OVER down)::BIGINT AS tp, (sum(sum(1 - exited)) OVER down)::BIGINT AS fp,
        tp / nullif(sum(sum(exited)) OVER whole, 0) AS true_positive_rate,
        fp / nullif(sum(sum(1 - exited)) OVER whole, 0) AS false_positive_rate, tp / (tp + fp) AS precision_score,
        sum(sum(exited)) OVER whole / sum(count(*)) OVER whole AS prevalence
    FROM {LABELLED_PREDICTIONS} GROUP BY model_version, p
    WINDOW whole AS (PARTITION BY model_version), down AS (PARTITION BY model_version ORDER BY p DESC)"""

CALIBRATION_CURVE = f"""
    SELECT model_version, len([edge FOR edge IN range(1, 10) IF edge / 10 < p])::INT AS bin_no, count(*) AS cases,
        avg(p) AS mean_probability, avg(exited) AS churn_fraction
    FROM {LABELLED_PREDICTIONS} GROUP BY 1, 2"""

CONFUSION_MATRICES = f"""
    SELECT model_version, actual, predicted, count(*) FILTER (exited = actual AND (p > 0.5)::INT = predicted) AS cases,
        cases / nullif(count(*) FILTER (exited = actual), 0) AS class_share
    FROM {LABELLED_PREDICTIONS}, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted) GROUP BY 1, 2, 3"""

THRESHOLD_SWEEP = f"""
    SELECT threshold_pct, count(*) FILTER (is_flagged) AS flagged,
        count(*) FILTER (is_flagged AND exited = 1) AS caught,
        flagged - caught AS false_alarms, count(*) FILTER (exited = 1) - caught AS missed,
        if(threshold_pct = 50, NULL, count(*) FILTER (p >= (threshold_pct - 10) / 100 AND NOT is_flagged)) AS flipped
    FROM (
        SELECT *, p >= threshold_pct / 100 AS is_flagged
        FROM {with_scores(_COMPLETE_LABELLED)}, unnest([50, 60, 70, 80, 90]) t(threshold_pct))
    GROUP BY threshold_pct"""

_GROUP_ROWS = (
    "SELECT '@' AS attribute, @ AS group_name, exited, p FROM cases WHERE @ IS NOT NULL"
)

FAIRNESS_AUDIT = f"""
    WITH cases AS (
        SELECT *, CASE WHEN age <= 0 THEN NULL WHEN age <= 35 THEN 'young' WHEN age <= 50 THEN 'middle'
            WHEN age <= 65 THEN 'senior' WHEN age <= 100 THEN 'elder' END AS age_group
        FROM {with_scores(_COMPLETE_LABELLED)}),
    members AS ({union(_GROUP_ROWS, ("gender", "geography", "age_group"))})
    SELECT attribute, group_name, cases AS customers, churners / cases AS base_rate, (tp + fp)
        / cases AS prediction_rate,
        accuracy, precision_score, recall_score, coalesce(roc_auc, 0) AS roc_auc,
        max(accuracy) OVER peers - min(accuracy) OVER peers AS accuracy_gap, accuracy_gap > 0.1 AS concern
    FROM {metrics("members", "attribute, group_name")} WINDOW peers AS (PARTITION BY attribute)"""

EXPECTATION_AUDIT = f"""
    SELECT coalesce(band, 'all') AS expected_band, count(*) AS profiles, count(*) FILTER (NOT is_valid) AS errors,
        count(*) FILTER (is_valid AND CASE band WHEN 'high' THEN p >= 0.6 WHEN 'low' THEN p <= 0.4
            ELSE p BETWEEN 0.3 AND 0.7 END) AS correct,
        correct / nullif(profiles - errors, 0) AS correct_share
    FROM (
        SELECT p, {IS_VALID} AS is_valid, CASE WHEN regexp_matches(expected_risk, 'High|Very high') THEN 'high'
            WHEN regexp_matches(expected_risk, 'Low|Very low') THEN 'low' ELSE 'medium' END AS band
        FROM {with_scores("review_profiles")})
    GROUP BY ROLLUP (band)"""
