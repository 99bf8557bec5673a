"""Histograms, kernel density estimates and box plot statistics, per column and cohort.

``cohorts`` is always an array expression listing the cohorts a row belongs to. Cohorts have low cardinality, so the
statistics (one row per column and cohort) are small enough to broadcast join back to the values.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.operators.frames import create_literal_df
from holdfast.operators.summary import QUARTILES, melt_by_cohort, summarize_cohorts

SERIES_KEY_COLUMNS = ["column_name", "cohort"]
CELLS_PER_BANDWIDTH = 32
KERNEL_CUTOFF = 8


def _create_series_table(
    long_df: DataFrame, rows: Iterable[tuple], fields_ddl: str
) -> DataFrame:
    cohort_type = dict(long_df.dtypes)["cohort"]
    return create_literal_df(
        long_df.sparkSession,
        rows,
        f"column_name string, cohort {cohort_type}, {fields_ddl}",
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], cohorts: Column, bins: int = 30
) -> DataFrame:
    """Compute counts and densities in equal-width bins over each series' range, including empty bins."""
    long_df = melt_by_cohort(df, columns, cohorts)
    rows = []
    for series_key, summary in summarize_cohorts(df, columns, cohorts, [0.5]).items():
        if summary.count:
            margin = 0.5 if summary.minimum == summary.maximum else 0.0
            low = summary.minimum - margin
            high = summary.maximum + margin
            rows.append(
                (
                    *series_key,
                    low,
                    high - low,
                    summary.count,
                    summary.mean,
                    summary.median,
                )
            )
    ranges = _create_series_table(
        long_df,
        rows,
        "range_min double, span double, n bigint, mean double, median double",
    )

    bin_index_expr = (
        f"int(least(floor(try_divide({bins} * (value - range_min), span)), {bins - 1}))"
    )
    counts = (
        long_df.join(broadcast(ranges), SERIES_KEY_COLUMNS)
        .groupBy(*SERIES_KEY_COLUMNS, *to_aliased_columns(bin_no=bin_index_expr))
        .agg(*to_aliased_columns(customers="count(*)"))
    )
    return (
        ranges.withColumns(
            to_column_map(
                bin_no=f"explode(sequence(0, {bins - 1}))", bin_width=f"span / {bins}"
            )
        )
        .join(broadcast(counts), [*SERIES_KEY_COLUMNS, "bin_no"], "left")
        .fillna(0, "customers")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "bin_no",
            "range_min",
            "bin_width",
            "customers",
            "try_divide(customers, n * bin_width) AS density",
            "mean AS mean_value",
            "median AS median_value",
        )
    )


def estimate_kernel_densities(
    df: DataFrame, columns: Sequence[str], cohorts: Column, grid_size: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on an evenly spaced grid over each series' range.

    Values are pre-aggregated into bins much narrower than the bandwidth, and the kernel is truncated at
    ``KERNEL_CUTOFF`` bandwidths. Cost after the scan is nearly independent of data size, with error well below 1%.
    """
    long_df = melt_by_cohort(df, columns, cohorts)
    grids = _create_series_table(
        long_df,
        [
            (
                *series_key,
                s.minimum,
                (s.maximum - s.minimum) / (grid_size - 1),
                s.sample_std * s.count**-0.2,
                s.count,
            )
            for series_key, s in summarize_cohorts(df, columns, cohorts).items()
            if s.sample_std
        ],
        "start double, step double, bandwidth double, n bigint",
    )
    binned_df = (
        long_df.join(broadcast(grids), SERIES_KEY_COLUMNS)
        .groupBy(
            *SERIES_KEY_COLUMNS,
            expr(f"floor((value - start) / bandwidth * {CELLS_PER_BANDWIDTH})"),
        )
        .agg(*to_aliased_columns(size="count(*)", offset="avg(value - start)"))
    )
    first_point_expr = (
        f"int(greatest(floor((offset - {KERNEL_CUTOFF} * bandwidth) / step), 0))"
    )
    last_point_expr = f"int(least(ceil((offset + {KERNEL_CUTOFF} * bandwidth) / step), {grid_size - 1}))"
    kernel_expr = f"exp(-0.5D * z * z) / (bandwidth * {math.sqrt(2 * math.pi)}D)"
    densities = (
        binned_df.join(broadcast(grids), SERIES_KEY_COLUMNS)
        .withColumns(
            to_column_map(
                point_no=f"explode(sequence({first_point_expr}, {last_point_expr}))"
            )
        )
        .withColumns(to_column_map(z="(point_no * step - offset) / bandwidth"))
        .groupBy(*SERIES_KEY_COLUMNS, "point_no")
        .agg(*to_aliased_columns(density=f"sum(size / n * {kernel_expr})"))
    )
    return (
        grids.withColumns(
            to_column_map(point_no=f"explode(sequence(0, {grid_size - 1}))")
        )
        .join(broadcast(densities), [*SERIES_KEY_COLUMNS, "point_no"], "left")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "point_no",
            "start + point_no * step AS grid_value",
            "bandwidth",
            "coalesce(density, 0D) AS density",
        )
    )


def compute_box_plot_stats(
    df: DataFrame, columns: Sequence[str], cohorts: Column, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    long_df = melt_by_cohort(df, columns, cohorts)
    quartile_stats = _create_series_table(
        long_df,
        [
            (
                *series_key,
                *map(summary.quantile, QUARTILES),
                *summary.fences(iqr_multiplier),
            )
            for series_key, summary in summarize_cohorts(
                df, columns, cohorts, QUARTILES
            ).items()
        ],
        "q1 double, median double, q3 double, lower double, upper double",
    )
    return (
        long_df.join(broadcast(quartile_stats), SERIES_KEY_COLUMNS)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            *to_aliased_columns(
                value_count="count(*)",
                q1="min(q1)",
                median_value="min(median)",
                q3="min(q3)",
                whisker_low="min(least(IF(value >= lower, value, NULL), q1))",
                whisker_high="max(greatest(IF(value <= upper, value, NULL), q3))",
                low_outliers="count_if(value < lower)",
                high_outliers="count_if(value > upper)",
            )
        )
    )
