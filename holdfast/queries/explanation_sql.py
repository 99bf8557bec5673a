"""Partial dependence in DuckDB SQL. Shapley values are tested against a full enumeration instead."""

from holdfast.queries.shared_sql import (
    COMPLETE_CUSTOMERS,
    render_per_column,
    with_scores,
)

PARTIAL_DEPENDENCE = f"""
    WITH grid AS (
        SELECT forced, point_no::INT AS point_no, low + point_no * (high - low) / 49 AS grid_value
        FROM (VALUES ('age', 18, 80), ('balance', 0, 250000), ('credit_score', 300, 850)) r(forced, low, high),
            range(50) n(point_no)),
    variants AS (
        SELECT * REPLACE ({render_per_column("if(forced = '@', grid_value, @) AS @", ("age", "balance", "credit_score"))})
        FROM {COMPLETE_CUSTOMERS}, grid)
    SELECT forced AS feature, point_no, grid_value, avg(p) AS mean_probability FROM {with_scores("variants")} GROUP BY ALL"""
