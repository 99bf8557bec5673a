"""Exact moments and quantiles for columns of any size.

Spark's exact ``percentile`` collects every distinct value of a column in one buffer. Instead, each scan here builds a
histogram, and the next refines only the bins (cells) that contain a target rank. Two or three scans are enough for a
trillion values. Input rows are never shuffled or sorted, and the data collected to the driver is bounded by the number
of bins rather than the table size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import Any, NamedTuple, Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from holdfast.functions.numeric import finite_or_null, is_finite
from holdfast.functions.sql import sql_literal, to_aliased_columns, quoted, sql_struct
from holdfast.operators.frames import melt
from holdfast.operators.joins import salted_join
from holdfast.operators.running import running

QUARTILES = (0.25, 0.5, 0.75)

# The first scan bins values by rounding to ten significant bits (Veltkamp's splitting), so it does not need the value
# range and keeps small integers in separate bins. Clamping prevents overflow.
_CLAMPED = "greatest(least(double(value), 1E290), -1E290)"
_SCALED = f"{_CLAMPED} * {2 ** (53 - 10) + 1}D"
FIRST_CELL = f"{_SCALED} - ({_SCALED} - {_CLAMPED})"

# Spark's skewness divides by a power of the variance, which would underflow to zero for very small values.
CELL_SKEWNESS = "coalesce(skewness(IF(abs(value) > 1E-30, value, 0)), 0D)"

# Total number of bins per refinement scan, divided evenly among the unresolved brackets.
CELLS_PER_SCAN = 1 << 18


def _to_fraction(quantile: float) -> Fraction:
    # Use exact positions so that a tertile falling on a value equals that value, with no rounding error.
    return Fraction(quantile).limit_denominator(100_000)


@dataclass(frozen=True)
class Summary:
    """Summary statistics for a column's finite values; ``missing`` counts nulls, NaNs and infinities."""

    count: int = 0
    missing: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    squared_deviations: float = 0.0
    skewness: float | None = None
    value_at_rank: dict[int, float] = field(default_factory=dict)

    @property
    def population_std(self) -> float | None:
        return math.sqrt(self.squared_deviations / self.count) if self.count else None

    @property
    def sample_std(self) -> float | None:
        return (
            math.sqrt(self.squared_deviations / (self.count - 1))
            if self.count > 1
            else None
        )

    @property
    def median(self) -> float | None:
        return self.quantile(0.5)

    def quantile(self, quantile: float) -> float | None:
        """Return a previously requested quantile using linear interpolation, or ``None`` if there are no values."""
        if not self.count:
            return None
        position = _to_fraction(quantile) * (self.count - 1)
        low = self.value_at_rank[math.floor(position)]
        high = self.value_at_rank[math.ceil(position)]
        return low + (high - low) * float(position % 1)

    def fences(self, reach: float) -> tuple[float | None, float | None]:
        """Return the outlier fences ``Q1 - reach * IQR`` and ``Q3 + reach * IQR``."""
        if not self.count:
            return None, None
        q1, q3 = self.quantile(0.25), self.quantile(0.75)
        return q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)

    def median_filled(self) -> Self:
        """Return the column's moments after median imputation, without another scan."""
        if not self.count:
            return self
        row_count = self.count + self.missing
        offset = self.median - self.mean
        squared_deviations = (
            self.squared_deviations
            + offset * offset * self.count * self.missing / row_count
        )
        return type(self)(
            row_count,
            0,
            self.minimum,
            self.maximum,
            self.mean + offset * self.missing / row_count,
            squared_deviations,
        )


class _Bracket(NamedTuple):
    """Search interval ``[low, high]`` for a column and cohort's target ranks; ``below`` counts values under ``low``."""

    column_no: int
    cohort: str | int
    summary: Summary
    low: float
    high: float
    below: int
    ranks: list[int]


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (),
    skewness: bool = False,
) -> dict[str, Summary]:
    """Compute exact moments and ``quantiles`` per column, and optionally ``skewness`` for non-constant columns."""
    cohort_df = df.selectExpr(*map(quoted, columns), "0 AS cohort")
    summaries = summarize_ranks(
        cohort_df, columns, _quantile_ranks(quantiles), skewness=skewness
    )
    return {column: summaries[column, 0] for column in columns}


def summarize_cohorts(
    df: DataFrame,
    columns: Sequence[str],
    cohorts: Column,
    quantiles: Sequence[float] = (),
) -> dict[tuple[str, Any], Summary]:
    """Like ``summarize``, but per column and cohort. ``cohorts`` is an array of each row's low-cardinality cohorts."""
    return summarize_ranks(
        _explode_cohorts(df, columns, cohorts), columns, _quantile_ranks(quantiles)
    )


def melt_by_cohort(df: DataFrame, columns: Sequence[str], cohorts: Column) -> DataFrame:
    """Unpivot to one (``cohort``, ``column_name``, ``value``) row per finite value and cohort it belongs to."""
    return melt(_explode_cohorts(df, columns, cohorts), columns, ["cohort"]).where(
        is_finite("value")
    )


def _explode_cohorts(
    df: DataFrame, columns: Sequence[str], cohorts: Column
) -> DataFrame:
    return df.select(*map(quoted, columns), explode(cohorts).alias("cohort"))


def _quantile_ranks(quantiles: Sequence[float]) -> Callable[[int], list[int]] | None:
    def get_ranks(count: int) -> list[int]:
        return [
            round_fn(_to_fraction(quantile) * (count - 1))
            for quantile in quantiles
            for round_fn in (math.floor, math.ceil)
        ]

    return get_ranks if quantiles else None


def summarize_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Callable[[int], Iterable[int]] | None,
    data_type: str = "double",
    skewness: bool = False,
) -> dict[tuple[str, Any], Summary]:
    """Summarize ``columns``, cast to ``double`` or ``bigint``, per non-null value of the low-cardinality ``cohort``.

    ``ranks`` maps a value count to the 0-based target ranks. A cohort with no rows has an empty summary.
    """

    def unpivot_columns(column_indices: Sequence[int]) -> DataFrame:
        stack_args = ", ".join(
            f"{i}, CAST({quoted(columns[i])} AS {data_type})" for i in column_indices
        )
        long_df = df.selectExpr(
            "cohort",
            f"stack({len(column_indices)}, {stack_args}) AS (column_no, value)",
        )
        return long_df.withColumn("value", F.expr(finite_or_null("value")))

    summaries: dict[tuple[str, Any], Summary] = defaultdict(Summary)
    brackets: list[_Bracket] = []
    keys = [
        "column_no",
        "cohort",
        *(to_aliased_columns(cell=FIRST_CELL) if ranks else []),
    ]
    moment_exprs = {
        "rows": "count(*)",
        "total": "sum(double(value))",
        "variance": "var_pop(value)",
    }
    if skewness:
        moment_exprs["skewness"] = CELL_SKEWNESS
    initial_bins = _aggregate_bins(
        unpivot_columns(range(len(columns))), keys, **moment_exprs
    )
    for (column_index, cohort), bins in initial_bins.groupby(["column_no", "cohort"]):
        cohort = cohort if isinstance(cohort, str) else int(cohort)
        summary = summaries[columns[column_index], cohort] = _merge_moments(bins)
        if ranks:
            target_ranks = [
                rank for rank in set(ranks(summary.count)) if 0 <= rank < summary.count
            ]
            initial_bracket = _Bracket(
                int(column_index),
                cohort,
                summary,
                summary.minimum,
                summary.maximum,
                0,
                target_ranks,
            )
            brackets += _resolve_ranks(initial_bracket, bins)

    while brackets:
        bins_per_bracket = max(CELLS_PER_SCAN // len(brackets), 3)
        refined_bins = _refine_bins(
            unpivot_columns(sorted({bracket.column_no for bracket in brackets})),
            brackets,
            bins_per_bracket,
        )
        by_bracket = refined_bins[refined_bins.cell >= 0].groupby(
            refined_bins.cell // bins_per_bracket
        )
        brackets = [
            sub_bracket
            for i, bins in by_bracket
            for sub_bracket in _resolve_ranks(brackets[i], bins)
        ]
    return summaries


def _aggregate_bins(
    values: DataFrame, keys: Sequence[str | Column], **extra_aggs: str
) -> pd.DataFrame:
    """Collect the count, min, max and any extra aggregates for each non-empty bin."""
    agg_exprs = to_aliased_columns(
        n="count(value)",
        low="coalesce(min(value), 0)",
        high="coalesce(max(value), 0)",
        **extra_aggs,
    )
    return values.groupBy(*keys).agg(*agg_exprs).toArrow().to_pandas()


def _merge_moments(cells: pd.DataFrame) -> Summary:
    nonempty_bins = cells[cells.n > 0]
    value_count = int(nonempty_bins.n.sum())
    row_count = int(cells.rows.sum())
    if not value_count:
        return Summary(missing=row_count)
    low = nonempty_bins.low.min().item()
    high = nonempty_bins.high.max().item()
    if low == high:
        # Detect constant columns by min and max, since floating-point summation can leave a small nonzero variance.
        return Summary(value_count, row_count - value_count, low, high, low)
    mean = float(nonempty_bins.total.sum()) / value_count
    squared_deviations = float(
        nonempty_bins.n
        @ (nonempty_bins.variance + (nonempty_bins.total / nonempty_bins.n - mean) ** 2)
    )
    skewness = (
        _merge_skewness(
            nonempty_bins, mean, math.sqrt(squared_deviations / value_count)
        )
        if squared_deviations and "skewness" in nonempty_bins
        else None
    )
    return Summary(
        value_count,
        row_count - value_count,
        low,
        high,
        mean,
        squared_deviations,
        skewness,
    )


def _merge_skewness(cells: pd.DataFrame, mean: float, std: float) -> float:
    """Compute the overall skewness (third standardized moment) from each bin's mean, variance and skewness."""
    offsets = (cells.total / cells.n - mean) / std
    scaled_stds = cells.variance**0.5 / std
    return float(
        cells.n
        @ (cells.skewness * scaled_stds**3 + 3 * scaled_stds**2 * offsets + offsets**3)
        / cells.n.sum()
    )


def _resolve_ranks(bracket: _Bracket, cells: pd.DataFrame) -> Iterator[_Bracket]:
    """Record the ranks resolved by a bin's min or max, and yield a bracket for each bin with unresolved ranks."""
    cells = cells[cells.n > 0].sort_values("low")
    counts, lows, highs = (cells[stat].to_numpy() for stat in ("n", "low", "high"))
    start_ranks = bracket.below + counts.cumsum() - counts
    unresolved_ranks = defaultdict(list)
    for rank, bin_index in zip(
        bracket.ranks, start_ranks.searchsorted(bracket.ranks, side="right") - 1
    ):
        if rank == start_ranks[bin_index] or lows[bin_index] == highs[bin_index]:
            bracket.summary.value_at_rank[rank] = lows[bin_index].item()
        elif rank == start_ranks[bin_index] + counts[bin_index] - 1:
            bracket.summary.value_at_rank[rank] = highs[bin_index].item()
        else:
            unresolved_ranks[bin_index].append(rank)
    for bin_index, ranks in unresolved_ranks.items():
        yield bracket._replace(
            low=lows[bin_index].item(),
            high=highs[bin_index].item(),
            below=int(start_ranks[bin_index]),
            ranks=ranks,
        )


def _refine_bins(
    values: DataFrame, brackets: Sequence[_Bracket], width: int
) -> pd.DataFrame:
    """Count values in ``width`` equal, consecutively numbered bins per bracket. Values in no bracket go to bin -1."""
    bounds: dict[int, dict[str | int, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for i, bracket in enumerate(brackets):
        entry = sql_struct(
            low=sql_literal(bracket.low),
            high=sql_literal(bracket.high),
            start=str(i * width),
        )
        bounds[bracket.column_no][bracket.cohort].append(entry)

    def to_nested_literal(entries: dict | list) -> str:
        if isinstance(entries, list):
            return f"array({', '.join(entries)})"
        return (
            "map("
            + ", ".join(
                f"{sql_literal(key)}, {to_nested_literal(inner)}"
                for key, inner in entries.items()
            )
            + ")"
        )

    # With the bounds in a map literal, the generated code only needs enough branches for one column and cohort.
    bracket_exprs = [
        f"get(own, {i})"
        for i in range(
            max(
                len(entries)
                for by_cohort in bounds.values()
                for entries in by_cohort.values()
            )
        )
    ]
    branches = " ".join(
        f"WHEN value >= {expr}.low AND value <= {expr}.high "
        f"THEN {expr}.start + floor((value - {expr}.low) / ({expr}.high - {expr}.low) * {width - 1})"
        for expr in bracket_exprs
    )
    with_bounds_df = values.withColumn(
        "own", F.expr(f"try_element_at({to_nested_literal(bounds)}[column_no], cohort)")
    )
    return _aggregate_bins(
        with_bounds_df, to_aliased_columns(cell=f"CASE {branches} ELSE -1 END")
    )


def group_medians(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Return a DataFrame of the exact ``median`` per ``group`` and ``column_name``, for any group count or size."""
    keys = [group, "column_name"]
    long_df = melt(df, columns, [group]).where(
        f"{quoted(group)} IS NOT NULL AND {is_finite('value')}"
    )
    counts_df = long_df.groupBy(*keys, "value").agg(
        *to_aliased_columns(size="count(*)")
    )
    cumulative_df = running(counts_df, keys, ["value"], sums={"reached": "size"})
    group_sizes_df = cumulative_df.groupBy(*keys).agg(
        *to_aliased_columns(n="sum(size)")
    )
    middle_values_df = salted_join(cumulative_df, group_sizes_df, keys).where(
        "2 * reached >= n AND 2 * (reached - size) <= n"
    )
    return middle_values_df.groupBy(*keys).agg(
        *to_aliased_columns(median="min(value) + (max(value) - min(value)) / 2")
    )
