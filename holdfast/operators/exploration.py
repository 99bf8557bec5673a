"""Churn rates and profiles by category and cohort. Functions that compute churn expect labelled customers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.customers import AGE_BIN_EDGES, LABEL_COLUMN
from holdfast.functions.numeric import (
    bin_index,
    replace_non_finite_with_null,
    index_to_label,
    percent,
)
from holdfast.functions.sql import double, to_aliased_columns, quoted, text
from holdfast.operators.frames import aggregate_rows, melt, with_group_totals
from holdfast.operators.summary import summarize

AGE_BAND = index_to_label(
    bin_index("age", AGE_BIN_EDGES), ("18-30", "31-40", "41-50", "51-60", "60+")
)
IS_YOUNG = "age <= 35"
IS_SENIOR = "age >= 55"
TOP_QUANTILE = 0.75


def _churn_agg_exprs(condition: str = "true") -> dict[str, str]:
    customer_count = f"count_if({condition})"
    churner_count = f"count_if(({condition}) AND {LABEL_COLUMN} = 1)"
    return {
        "customers": customer_count,
        "churners": churner_count,
        "churn_pct": percent(churner_count, customer_count),
    }


def category_shares(
    df: DataFrame, columns: Sequence[str], of_known: Sequence[str] = ()
) -> DataFrame:
    """Compute each category's count and percentage of rows. Columns in ``of_known`` exclude nulls from the total."""
    include_nulls = " AND ".join(
        ["true", *(f"column_name <> {text(column)}" for column in of_known)]
    )
    long_df = melt(df, columns, data_type="string", value="category")
    counts = long_df.groupBy("column_name", "category").agg(
        *to_aliased_columns(customers="count(*)")
    )
    return (
        with_group_totals(
            counts,
            ["column_name"],
            total=f"sum(IF(category IS NOT NULL OR {include_nulls}, customers, 0))",
        )
        .select(
            *counts.columns,
            *to_aliased_columns(share_pct=percent("customers", "total")),
        )
        .filter("category IS NOT NULL")
    )


def churn_by_dimension(customers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute retained and churned counts and the churn rate for each value of each dimension in a single scan."""
    return (
        melt(
            customers,
            dimensions,
            [LABEL_COLUMN],
            "string",
            name="dimension",
            value="category",
        )
        .filter("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(
            *to_aliased_columns(
                **_churn_agg_exprs(), retained=f"count_if({LABEL_COLUMN} = 0)"
            )
        )
        .select(
            "dimension", "category", "customers", "retained", "churners", "churn_pct"
        )
    )


def churn_pivot(
    customers: DataFrame,
    group_column: str,
    pivot_column: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Compute the churn rate by ``group_column``, pivoted on ``pivot_column``. Empty cells are null."""
    pivot_exprs = {
        f"{v.lower()}_churn_pct": _churn_agg_exprs(
            f"{quoted(pivot_column)} = {text(v)}"
        )["churn_pct"]
        for v in pivot_values
    }
    return (
        customers.dropna(subset=group_column)
        .groupBy(group_column)
        .agg(*to_aliased_columns(**pivot_exprs))
    )


def group_profile(
    customers: DataFrame, group_column: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute each group's size, churn and measure means. ``measures`` maps output names to source columns."""
    mean_exprs = {
        f"avg_{name}": f"avg({quoted(column)})" for name, column in measures.items()
    }
    profiles = (
        replace_non_finite_with_null(customers)
        .dropna(subset=group_column)
        .groupBy(group_column)
        .agg(*to_aliased_columns(**_churn_agg_exprs(), **mean_exprs))
    )
    return normalize_by_max(profiles, list(measures))


def normalize_by_max(profiles: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Add ``relative_<name>``: ``avg_<name>`` divided by its maximum across groups, e.g. for a radar chart."""
    with_max_df = with_group_totals(
        profiles, [], **{f"max_{name}": f"max(avg_{name})" for name in measure_names}
    )
    ratio_exprs = {
        f"relative_{name}": f"try_divide(avg_{name}, max_{name})"
        for name in measure_names
    }
    return with_max_df.select(*profiles.columns, *to_aliased_columns(**ratio_exprs))


def profile_rule_based_cohorts(customers: DataFrame) -> DataFrame:
    """Compute size, churn and averages for the high-value, highly active, young and senior cohorts, which overlap."""
    summaries = summarize(customers, ("balance", "estimated_salary"), [TOP_QUANTILE])
    cohorts = {
        "HighValue": " OR ".join(
            f"{c} > {double(s.quantile(TOP_QUANTILE))}" for c, s in summaries.items()
        ),
        "HighlyActive": "is_active_member = 1 AND has_cr_card = 1 AND num_of_products >= 2",
        "YoungCustomer": IS_YOUNG,
        "SeniorCustomer": IS_SENIOR,
    }
    row_exprs = [
        {
            "cohort": text(name),
            "customers": f"count_if({condition})",
            "share_pct": percent(f"count_if({condition})", "count(*)"),
            "churn_pct": _churn_agg_exprs(condition)["churn_pct"],
            **{
                f"avg_{c}": f"avg(IF({condition}, {c}, NULL))"
                for c in ("age", "balance", "tenure")
            },
        }
        for name, condition in cohorts.items()
    ]
    return aggregate_rows(replace_non_finite_with_null(customers), row_exprs)


def summarize_churn(customers: DataFrame) -> DataFrame:
    """Compute the churn rate overall, for six key cohorts, by country and by number of products."""
    high_balance_threshold = summarize(customers, ["balance"], [TOP_QUANTILE])[
        "balance"
    ].quantile(TOP_QUANTILE)
    cohorts = {
        "all": "true",
        "senior": IS_SENIOR,
        "young": IS_YOUNG,
        "active": "is_active_member = 1",
        "inactive": "is_active_member = 0",
        "zero_balance": "balance = 0",
        "high_balance": f"balance > {double(high_balance_threshold)}",
    }
    row_exprs = [
        {"cohort": text(name), **_churn_agg_exprs(condition)}
        for name, condition in cohorts.items()
    ]
    dimension_churn = churn_by_dimension(
        customers.withColumnRenamed("num_of_products", "products"),
        ["geography", "products"],
    )
    return aggregate_rows(
        replace_non_finite_with_null(customers), row_exprs
    ).unionByName(
        dimension_churn.selectExpr(
            "concat(dimension, '=', category) AS cohort", *_churn_agg_exprs()
        )
    )
