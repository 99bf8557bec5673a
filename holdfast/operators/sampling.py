"""Deterministic random sampling and splitting.

Rows are selected by a hash of the seed and key, so results do not depend on row order, partitioning or task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.sql import to_column_map, quoted
from holdfast.operators.summary import summarize_ranks

SEED = 42


def _draw(keys: Sequence[str], seed: int) -> str:
    # For a single bigint key this hash is one-to-one, so there are no collisions.
    return f"xxhash64({seed}L, {', '.join(map(quoted, keys))})"


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return df.orderBy(expr(_draw(keys, seed)), *keys).limit(size)


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    test_share: float = 0.2,
    folds: Sequence[int] = (),
    seed: int = SEED,
) -> DataFrame:
    """Flag ``test_share`` of each class of an integer label as ``is_test``, rounded to the nearest row.

    For each ``k`` in ``folds``, ``fold_of_k`` assigns each class's training rows to ``k`` folds whose sizes differ by
    at most one. Cutoffs are exact order statistics of the row hashes, so rows are never ranked or shuffled.
    """
    if not 0 <= test_share < 1:
        raise ValueError("test_share must be at least 0 and below 1")
    test_fraction = Fraction(test_share).limit_denominator(100_000)
    hash_expr = _draw(keys, seed)
    cutoff_fractions = [
        Fraction(fold, num_folds)
        for num_folds in (1, *folds)
        for fold in range(num_folds)
    ]

    def get_cutoff_rank(row_count: int, fraction: Fraction) -> int:
        """Count a class's rows below a cutoff: all test rows plus ``fraction`` of the training rows."""
        test_count = int(row_count * test_fraction + Fraction(1, 2))
        return test_count + int((row_count - test_count) * fraction)

    hashes_df = df.selectExpr(f"{quoted(label)} AS cohort", f"{hash_expr} AS draw")
    class_summaries = summarize_ranks(
        hashes_df,
        ["draw"],
        lambda n: [get_cutoff_rank(n, fraction) for fraction in cutoff_fractions],
        "bigint",
    )

    def build_below_cutoff_expr(fraction: Fraction) -> str:
        cutoffs = {
            value: s.value_at_rank.get(get_cutoff_rank(s.count, fraction))
            for (_, value), s in class_summaries.items()
        }
        decode_args = "".join(
            f"{value}, {cutoff}L, "
            for value, cutoff in cutoffs.items()
            if cutoff is not None
        )
        return f"({hash_expr} < decode({quoted(label)}, {decode_args}NULL, bigint(NULL))) IS NOT FALSE"

    def build_fold_expr(num_folds: int) -> str:
        branches = " ".join(
            f"WHEN {build_below_cutoff_expr(Fraction(fold, num_folds))} THEN {fold - 1}"
            for fold in range(1, num_folds)
        )
        return f"CASE WHEN {build_below_cutoff_expr(Fraction(0))} THEN NULL {branches} ELSE {num_folds - 1} END"

    fold_exprs = {
        fold_column(num_folds): build_fold_expr(num_folds) for num_folds in folds
    }
    return df.withColumns(
        to_column_map(is_test=build_below_cutoff_expr(Fraction(0)), **fold_exprs)
    )


def fold_column(num_folds: int) -> str:
    """Return the name of the ``stratified_split`` column holding the 0-based fold index (null for test rows)."""
    return f"fold_of_{num_folds}"


def with_class_weights(split_df: DataFrame, label: str) -> DataFrame:
    """Add class weights that balance a 0/1 label across the training rows.

    ``balanced_weight`` sums to the training row count; ``boost_weight`` leaves the negative (non-churn) class at 1.
    """
    counts_df = split_df.filter("NOT is_test").selectExpr(
        f"count_if({quoted(label)} = 0)", f"count_if({quoted(label)} = 1)"
    )
    negatives, positives = counts_df.first()
    class_count_expr = f"IF({quoted(label)} = 1, {positives}L, {negatives}L)"
    return split_df.withColumns(
        to_column_map(
            balanced_weight=f"try_divide({negatives + positives}L, 2 * {class_count_expr})",
            boost_weight=f"IF({quoted(label)} = 1, try_divide({negatives}L, {positives}L), 1D)",
        )
    )
