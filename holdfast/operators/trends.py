"""Daily metrics and trends from the prediction log. Window functions run on daily aggregates, never on raw rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, window

from holdfast.customers import CATEGORICAL_FEATURES
from holdfast.functions.numeric import finite_or_null, ratio_or_zero
from holdfast.functions.scores import RISK_LEVELS
from holdfast.functions.sql import to_column_map, to_aliased_columns, text
from holdfast.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from holdfast.operators.frames import aggregate_rows, melt, with_row_number
from holdfast.operators.scoring import RISK_COUNTS
from holdfast.sources.payloads import with_payload_features

# Thresholds for flagging the predicted churn rate as unusual or high.
USUAL_CHURN_SHARE = (0.1, 0.8)
HIGH_CHURN_SHARE = 0.6

_CHURNER_COUNT = "count_if(churn_prediction)"
_MEANS = {
    f"avg_{column}": f"avg({finite_or_null(column)})"
    for column in ("churn_probability", "confidence")
}


def daily_rollup(log_df: DataFrame) -> DataFrame:
    """Aggregate prediction metrics by date. Dates without predictions are omitted."""
    mean_exprs = {name: f"coalesce({expr}, 0D)" for name, expr in _MEANS.items()}
    return log_df.groupBy(*to_aliased_columns(log_date=utc_date("ts"))).agg(
        *to_aliased_columns(
            total_predictions="count(*)",
            total_churners=_CHURNER_COUNT,
            **mean_exprs,
            **RISK_COUNTS,
        )
    )


def _select_daily_metrics(rollup_df: DataFrame) -> DataFrame:
    churn_columns = to_aliased_columns(
        churn_predictions="total_churners",
        churn_rate="total_churners / total_predictions",
    )
    return rollup_df.select("log_date", "total_predictions", *churn_columns, *_MEANS)


def fill_missing_dates(rollup_df: DataFrame) -> DataFrame:
    """Return metrics for every date in the rollup's range, zero-filling dates without predictions."""
    daily_df = _select_daily_metrics(rollup_df)
    days_until_next = (
        "coalesce(datediff(lead(log_date) OVER (ORDER BY log_date), log_date), 1)"
    )
    return (
        daily_df.withColumns(to_column_map(span=days_until_next))
        .withColumns(to_column_map(offset="explode(sequence(0, span - 1))"))
        .select(
            *to_aliased_columns(
                log_date="log_date + offset",
                **{c: f"IF(offset = 0, {c}, 0)" for c in daily_df.columns[1:]},
            )
        )
    )


def daily_trend(rollup_df: DataFrame) -> DataFrame:
    """Return daily metrics for the given rollup rows, ranked by date with the most recent first."""
    daily_df = _select_daily_metrics(rollup_df).drop("avg_confidence")
    return with_row_number(daily_df, "recency_rank", "log_date DESC").select(
        "log_date", "recency_rank", *daily_df.columns[1:]
    )


def period_over_period(rollup_df: DataFrame, days: int = 7) -> DataFrame:
    """For each date, compare the rolling mean daily churn rate with that of the previous period.

    Each period covers ``days`` dates that have predictions, rather than calendar days.
    """

    def build_rolling_mean_expr(start_offset: int, end_offset: int) -> str:
        return f"avg(daily_rate) OVER (ORDER BY log_date ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"

    rate_exprs = {
        "current_rate": build_rolling_mean_expr(days - 1, 0),
        "previous_rate": f"coalesce({build_rolling_mean_expr(2 * days - 1, days)}, 0D)",
    }
    cumulative_exprs = {
        f"{name}_to_date": f"sum(total_{name}) OVER (ORDER BY log_date)"
        for name in ("predictions", "churners")
    }
    change_columns = to_aliased_columns(
        change_pct=ratio_or_zero(
            "100 * (current_rate - previous_rate)", "previous_rate"
        )
    )
    return (
        rollup_df.withColumns(
            to_column_map(daily_rate="total_churners / total_predictions")
        )
        .withColumns(to_column_map(**rate_exprs, **cumulative_exprs))
        .select(
            "log_date", "daily_rate", *rate_exprs, *change_columns, *cumulative_exprs
        )
    )


def look_back(
    log_df: DataFrame, days: int = 30, as_of: datetime | None = None
) -> DataFrame:
    """Filter predictions to the ``days`` * 24 hours ending at ``as_of`` (default: the latest timestamp), inclusive."""
    as_of_df = (
        log_df.agg(F.max("ts"))
        if as_of is None
        else log_df.sparkSession.range(1).select(lit(as_of))
    )
    end_micros = as_of_df.toDF("ts").selectExpr("unix_micros(ts)").first()[0] or 0
    start_micros = end_micros - days * SECONDS_PER_DAY * MICROS_PER_SECOND
    return log_df.filter(
        f"ts BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
    )


def daily_metrics_with_total(log_df: DataFrame) -> DataFrame:
    """Return daily metrics plus a grand total row labelled ``total``, which is present even for empty input."""
    # ROLLUP emits no grand total for empty input. A dummy row with a null timestamp forces one without being counted.
    padded_df = log_df.unionByName(
        log_df.sparkSession.sql("SELECT timestamp(NULL) AS ts"),
        allowMissingColumns=True,
    )
    mean_exprs = {
        name: f"IF(grouping(day) = 1, coalesce({expr}, 0D), {expr})"
        for name, expr in _MEANS.items()
    }
    label_expr = "IF(grouping(day) = 1, 'total', string(day))"
    return (
        padded_df.withColumns(to_column_map(day=utc_date("ts")))
        .rollup("day")
        .agg(
            *to_aliased_columns(
                period_label=label_expr,
                predictions="count(ts)",
                churners=_CHURNER_COUNT,
                **mean_exprs,
            )
        )
        .filter("period_label IS NOT NULL")
        .drop("day")
    )


def risk_counts(log_df: DataFrame) -> DataFrame:
    """Count logged predictions by risk level, including levels with no predictions."""
    level_literals = map(text, RISK_LEVELS)
    row_exprs = [
        {"risk_level": level, "predictions": f"count_if(risk_level = {level})"}
        for level in level_literals
    ]
    return aggregate_rows(log_df, row_exprs)


def scores_by_dimension(log_df: DataFrame) -> DataFrame:
    """Aggregate predictions separately by date and by the country and gender in their payloads."""
    features_df = with_payload_features(log_df, CATEGORICAL_FEATURES).withColumns(
        to_column_map(date=utc_date("ts"))
    )
    prediction_columns = ["churn_prediction", "churn_probability"]
    return (
        melt(
            features_df,
            [*CATEGORICAL_FEATURES, "date"],
            prediction_columns,
            "string",
            name="dimension",
            value="category",
        )
        .filter("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(
            *to_aliased_columns(
                predictions="count(*)",
                predicted_churners=_CHURNER_COUNT,
                churn_rate=f"{_CHURNER_COUNT} / count(*)",
                avg_churn_probability=_MEANS["avg_churn_probability"],
            )
        )
    )


def hourly_churn_share(log_df: DataFrame) -> DataFrame:
    """Compute the predicted churn rate per hourly window and flag unusual or high values. Supports streaming input."""
    lower_bound, upper_bound = USUAL_CHURN_SHARE
    return (
        log_df.groupBy(window("ts", "1 hour"))
        .agg(
            *to_aliased_columns(
                predictions="count(*)",
                predicted_churners=_CHURNER_COUNT,
                churn_share=f"{_CHURNER_COUNT} / count(*)",
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "predictions",
            "predicted_churners",
            "churn_share",
            f"churn_share NOT BETWEEN {lower_bound}D AND {upper_bound}D AS is_unusual",
            f"churn_share > {HIGH_CHURN_SHARE}D AS is_high",
        )
    )
