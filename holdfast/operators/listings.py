"""Score listings for display: paginated reports, latest predictions and campaign targets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, max_by

from holdfast.customers import KEY_COLUMN, LABEL_COLUMN
from holdfast.functions.scores import customer_ref, format_dollars, format_percent
from holdfast.functions.sql import to_column_map, to_aliased_columns, quoted
from holdfast.functions.time import format_utc_timestamp
from holdfast.models.base import PROBABILITY_COLUMN
from holdfast.operators.frames import with_row_number
from holdfast.sources.payloads import with_payload_features


def filter_scores(
    predictions: DataFrame,
    risk_level: str | None = None,
    will_churn: bool | None = None,
) -> DataFrame:
    """Return logged predictions with a valid score, optionally filtered by risk level and predicted class."""
    filtered_df = predictions.filter(f"{PROBABILITY_COLUMN} BETWEEN 0 AND 1")
    for column, value in (("risk_level", risk_level), ("churn_prediction", will_churn)):
        if value is not None:
            filtered_df = filtered_df.filter(col(column) == value)
    return filtered_df


def paginate_scores(
    predictions: DataFrame,
    risk_level: str | None = None,
    will_churn: bool | None = None,
    sort_by: str = PROBABILITY_COLUMN,
    descending: bool = True,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Return one page (1-based) of the filtered and sorted scores. Only that page's payloads are parsed."""
    if page < 1 or size < 1:
        raise ValueError("The page and its size must be at least 1")
    filtered_df = filter_scores(predictions, risk_level, will_churn)
    offset = (page - 1) * size
    page_df = (
        filtered_df.orderBy(
            desc(sort_by) if descending else asc(sort_by), "prediction_id"
        )
        .offset(offset)
        .limit(size)
    )
    numbered_df = with_row_number(
        page_df,
        "place",
        f"{quoted(sort_by)} {'DESC' if descending else 'ASC'}, prediction_id",
    )
    return with_payload_features(numbered_df, ["balance"]).select(
        *to_aliased_columns(position_no=f"place + {offset}L"),
        "prediction_id",
        filtered_df.agg(count("*")).scalar().alias("matching_rows"),
        PROBABILITY_COLUMN,
        *to_aliased_columns(
            customer_ref=customer_ref(f"place + {offset}L"),
            decision_label="CASE churn_prediction WHEN true THEN 'Will Churn' WHEN false THEN 'Will Stay' END",
            probability_label=format_percent(PROBABILITY_COLUMN),
            balance_label=format_dollars("balance"),
        ),
    )


def get_latest_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recent predictions, with country and age parsed from their payloads."""
    latest_df = predictions.orderBy(desc("ts"), desc("prediction_id")).limit(limit)
    return with_payload_features(
        with_row_number(latest_df, "recency_rank", "ts DESC, prediction_id DESC"),
        ["geography", "age"],
    ).selectExpr(
        "prediction_id",
        "recency_rank",
        f"{format_utc_timestamp('ts')} AS time_label",
        PROBABILITY_COLUMN,
        "risk_level",
        "geography",
        "try_cast(age AS BIGINT) AS age",
    )


@dataclass(frozen=True)
class Campaign:
    """Retention campaign parameters: contact count, cost per contact, churner save rate and customer value."""

    contacts: int = 500
    contact_cost: int = 50
    save_rate: float = 0.6
    customer_value: int = 500


def plan_campaign(scored_df: DataFrame, campaign: Campaign = Campaign()) -> DataFrame:
    """Select the highest-risk customers by their latest record, with each contact's net value in whole dollars."""
    latest_df = (
        scored_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *[
                max_by(column, KEY_COLUMN).alias(column)
                for column in (PROBABILITY_COLUMN, LABEL_COLUMN)
            ]
        )
    )
    targets = latest_df.orderBy(desc(PROBABILITY_COLUMN), "customer_id").limit(
        campaign.contacts
    )
    expected_saved_value = round(campaign.save_rate * campaign.customer_value)
    return (
        with_row_number(
            targets, "target_rank", f"{PROBABILITY_COLUMN} DESC, customer_id"
        )
        .withColumns(
            to_column_map(
                net_value=f"IF({LABEL_COLUMN} = 1, {expected_saved_value}L, 0L) - {campaign.contact_cost}"
            )
        )
        .withColumns(
            to_column_map(
                cumulative_net_value="sum(net_value) OVER (ORDER BY target_rank)"
            )
        )
        .select(
            "customer_id",
            "target_rank",
            PROBABILITY_COLUMN,
            "net_value",
            "cumulative_net_value",
        )
    )
