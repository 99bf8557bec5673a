"""DuckDB SQL queries for saved customer segments."""

from holdfast.queries.exploration_sql import box_plots, histograms
from holdfast.queries.shared_sql import (
    COMPLETE_CUSTOMERS,
    CUSTOMERS,
    MEASURES,
    NUMERIC_FEATURES,
    RISK_LEVEL,
    render_per_column,
    unpivot,
    with_scores,
    union,
)

STANDARDIZED_FEATURES = f"""
    SELECT record_id, {render_per_column("coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @", NUMERIC_FEATURES)}
    FROM (SELECT record_id, {render_per_column("coalesce(@, median(@::DOUBLE) OVER ()) AS @", NUMERIC_FEATURES)} FROM {CUSTOMERS})"""

_MEMBERS_CTE = f"""members AS (
    FROM {CUSTOMERS} JOIN (
        SELECT record_id,
            first(segment_id ORDER BY {render_per_column("pow(z.@ - s.@, 2)", NUMERIC_FEATURES, " + ")}, segment_id) AS segment_id
        FROM ({STANDARDIZED_FEATURES}) z, segment_centers s GROUP BY record_id) USING (record_id))"""

SEGMENT_PROFILES = f"""
    WITH {_MEMBERS_CTE}
    SELECT segment_id, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
        100 * avg(exited) FILTER (exited IN (0, 1)) AS churn_pct, {render_per_column("avg(@) AS avg_@", MEASURES)},
        100 * avg(is_active_member) AS active_pct, 100 * avg(has_cr_card) AS card_pct
    FROM members GROUP BY segment_id"""

_SEGMENT_MIX_TEMPLATE = """
    SELECT segment_id, '@' AS dimension, @ AS category, count(*) AS customers,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY segment_id) AS share_pct
    FROM members WHERE @ IS NOT NULL GROUP BY segment_id, @"""

SEGMENT_MIX = (
    f"WITH {_MEMBERS_CTE} {union(_SEGMENT_MIX_TEMPLATE, ('geography', 'gender'))}"
)

SEGMENT_BOX_STATS = f"WITH {_MEMBERS_CTE} FROM ({box_plots(unpivot('members', MEASURES), 'segment_id')})"

SEGMENT_HISTOGRAMS = f"""
    WITH {_MEMBERS_CTE} SELECT * RENAME (cohort AS segment_id)
    FROM ({histograms(unpivot("(SELECT *, segment_id AS cohort FROM members)", MEASURES), 20)})"""

SEGMENT_COMPARISON = f"""
    WITH {_MEMBERS_CTE}
    SELECT segment_id, count(*) AS customers, sum(exited)::BIGINT AS churners, 100 * avg(exited) AS churn_pct,
        {render_per_column("avg(@) AS avg_@", MEASURES)}, {render_per_column("avg(@) / nullif(max(avg(@)) OVER (), 0) AS relative_@", MEASURES)}
    FROM members WHERE exited IN (0, 1) GROUP BY segment_id"""

SEGMENT_ACTIONS = f"""
    WITH {_MEMBERS_CTE}
    SELECT record_id, action_code, segment_id
    FROM members JOIN (
        SELECT segment_id, unnest([
            if(avg(exited) FILTER (exited IN (0, 1)) > 0.25, 'retention', NULL),
            if(avg(is_active_member) < 0.5, 'engagement', NULL), if(avg(balance) > 100000, 'premium', NULL),
            if(avg(num_of_products) < 1.5, 'cross_sell', NULL), if(avg(age) > 55, 'senior', NULL),
            if(avg(age) < 35, 'mobile', NULL)]) AS action_code
        FROM members GROUP BY segment_id) USING (segment_id)
    WHERE action_code IS NOT NULL"""

SEGMENT_RISK_SUMMARY = f"""
    WITH {_MEMBERS_CTE}
    SELECT segment_id, if(p IS NULL, 'Unscored', {RISK_LEVEL}) AS risk_level, count(*) AS customers,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY segment_id) AS share_pct, avg(p) AS avg_churn_probability,
        coalesce(sum(members.balance), 0) AS total_balance
    FROM members LEFT JOIN {with_scores(COMPLETE_CUSTOMERS)} USING (record_id) GROUP BY 1, 2"""
