"""Array and text expressions made of built-in functions, for work that stays inside one row."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**columns: Column) -> Column:
    """A struct of named columns."""
    return struct(*[column.alias(name) for name, column in columns.items()])


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Each element combined with all before it. The reach doubles in each step, so long arrays take n log n work."""

    def extend(partial: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            partial,
            lambda x, n: when(
                n >= reach, combine(x, get(partial, n - reach))
            ).otherwise(x),
        )

    return let(
        values,
        lambda x: aggregate(sequence(lit(0), log2(size(x) + 1).cast("int")), x, extend),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern: ``start`` and ``end`` in code points, and ``value``.

    The pattern must not match the empty string. The positions are running sums of the matches and the gaps between.
    """

    def locate(found: Column) -> Column:
        gaps = when(
            size(found) > 0, F.slice(split(text, pattern), 1, size(found))
        ).otherwise(found)
        ends = prefix_scan(
            zip_with(gaps, found, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            found,
            ends,
            lambda value, end: make_struct(
                start=end - length(value), end=end, value=value
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)
