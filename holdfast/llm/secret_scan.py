"""Find credentials in text, by their patterns and by the entropy of unlabelled strings. Built-in functions only.

Everything happens inside the row, so a scan is one stage without a shuffle or a Python worker.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from holdfast.llm.expressions import make_struct, let, find_match_spans, prefix_scan

# The kinds of span that a pattern finds, in the order that breaks ties. An assignment counts if its value is long.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 12
ENTROPY_KIND = "entropy"
SECRET_KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)

WINDOW = 20
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"
REDACTION_MASK = "[REDACTED]"


class CharacterClass(NamedTuple):
    """An alphabet of keys, and the entropy per character that most random windows over it reach but words do not."""

    alphabet: str
    bits: float


CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 3.0),
    CharacterClass(digits + ascii_lowercase, 3.6),
    CharacterClass(digits + ascii_uppercase, 3.6),
    CharacterClass(digits + ascii_letters + "+/_-", 3.8),
)

# Strings that look random but are no secrets: those without a digit or without a letter, names and paths made of words
# and short numbers, UUIDs, integrity digests, placeholders, and runs of the alphabet.
ALLOW_LIST = (
    r"^[^0-9]*+$",
    r"^[^A-Za-z]*+$",
    r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+(?![a-z0-9])|v?[0-9]{1,8}+|[/_+-])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567",
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Per row the ``doc_id`` and the ``secret_spans`` of its ``text``, as ``spans``. Other columns are ignored.

    A null text is empty. Each row is scanned by itself, whether its id is null, repeated or unique. An empty table
    gives an empty result.
    """
    # As a generator, the scan is evaluated once per row whatever is later derived from it or filtered on it.
    return docs.select(
        "doc_id",
        explode(array(find_secret_spans(col("text"), allow_list))).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str = REDACTION_MASK
) -> DataFrame:
    """All rows and columns, with ``mask`` in the place of each run of overlapping secrets. A null text stays null."""
    text = col("text")

    def redacted(spans: Column) -> Column:
        masked = let(
            split(text, ""),
            lambda characters: _mask_spans(
                characters, _add_previous_max_end(spans), mask
            ),
        )
        return when(size(spans) > 0, masked).otherwise(text)

    return docs.withColumn("text", let(find_secret_spans(text, allow_list), redacted))


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """An array of ``kind``, ``start`` and ``end`` in code points, the end exclusive, ordered by start and kind.

    It holds every match of ``PATTERNS``. A candidate string is added as ``entropy`` if a window of it is random enough
    for its character class, unless it lies within another span or a regular expression of ``allow_list`` finds it.
    """
    text = coalesce(text, lit(""))
    found = {
        kind: find_match_spans(text, pattern)
        for kind, pattern in SECRET_PATTERNS.items()
    }
    found["assign"] = F.filter(
        found["assign"], lambda match: _assigns_long_value(match["value"])
    )
    candidates = find_match_spans(text, CANDIDATE_PATTERN)
    found[ENTROPY_KIND] = F.filter(
        candidates, lambda match: _is_likely_secret(match["value"], allow_list)
    )

    ordered = sort_array(
        concat(*[_label_matches(matches, kind) for kind, matches in found.items()])
    )
    adding = F.filter(
        _add_previous_max_end(ordered),
        lambda span: (span["kind"] != ENTROPY_KIND) | (span["end"] > span["reach"]),
    )
    return transform(adding, lambda span: span.dropFields("reach"))


def max_window_entropy(run: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string over ``alphabet``.

    The counts are carried from each window to the next, and with them the sum of ``c log c``, of which only the terms
    of the character that leaves and the one that enters change. A string shorter than the window gives null.
    """

    def weight(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def slide(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        of_leaving = get(counts, leaving)
        of_entering = get(counts, entering) - entering.eqNullSafe(leaving).cast("int")
        lost = coalesce(weight(of_leaving) - weight(of_leaving - 1), lit(0.0))
        total = state["total"] - lost + weight(of_entering + 1) - weight(of_entering)
        moved = transform(
            counts,
            lambda c, n: c
            + (n == entering).cast("int")
            - n.eqNullSafe(leaving).cast("int"),
        )
        return make_struct(
            counts=moved,
            total=total,
            least=least(state["least"], when(step["is_full"], total)),
        )

    def steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda x, n: make_struct(
                entering=x, leaving=get(symbols, n - window), is_full=n >= window - 1
            ),
        )

    coded = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    empty = make_struct(
        counts=array_repeat(lit(0), len(alphabet)),
        total=lit(0.0),
        least=lit(None).cast("double"),
    )
    return aggregate(
        let(coded, steps),
        empty,
        slide,
        lambda state: log2(lit(window)) - state["least"] / window,
    )


def _assigns_long_value(match: Column) -> Column:
    return (
        length(regexp_extract(match, SECRET_PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_VALUE_LENGTH
    )


def _is_likely_secret(candidate: Column, allow_list: Sequence[str]) -> Column:
    def is_random(alphabet: str, bits: float) -> Column:
        runs = regexp_extract_all(candidate, lit(f"[{alphabet}]{{{WINDOW},}}"), 0)
        return exists(runs, lambda run: max_window_entropy(run, alphabet) >= bits)

    is_allowed = reduce(
        operator.or_, [candidate.rlike(pattern) for pattern in allow_list], lit(False)
    )
    return ~is_allowed & reduce(
        operator.or_,
        [is_random(*character_class) for character_class in CHARACTER_CLASSES],
    )


def _label_matches(matches: Column, kind: str) -> Column:
    label = {"tie": lit(SECRET_KINDS.index(kind)), "kind": lit(kind)}
    return transform(
        matches,
        lambda match: make_struct(start=match["start"], **label, end=match["end"]),
    )


def _add_previous_max_end(spans: Column) -> Column:
    """Add to ordered spans the ``reach`` of those before: their furthest end, or -1 for the first."""

    def reaching(ordered: Column, ends: Column) -> Column:
        def extended(span: Column, n: Column) -> Column:
            reach = coalesce(get(ends, n - 1), lit(-1))
            return make_struct(
                kind=span["kind"], start=span["start"], end=span["end"], reach=reach
            )

        return transform(ordered, extended)

    return let(
        spans,
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: reaching(ordered, ends)
        ),
    )


def _mask_spans(characters: Column, spans: Column, mask: str) -> Column:
    def between(start: Column, end: Column) -> Column:
        picked = transform(sequence(start, end - 1), lambda n: get(characters, n))
        return when(start < end, array_join(picked, "")).otherwise("")

    def gaps(reaching: Column) -> Column:
        opening = F.filter(reaching, lambda span: span["start"] > span["reach"])
        before = transform(opening, lambda span: between(span["reach"], span["start"]))
        return array_append(
            before, between(array_max(reaching["end"]), size(characters))
        )

    return array_join(let(spans, gaps), mask)
