"""Incremental token counting: update counts after edits without re-encoding entire documents.

Each document has a segment tree whose leaves are its words, that is, runs of whole pre-tokens. An edit re-encodes the
affected leaves, with enough context to keep the region aligned to pre-token boundaries, and updates their ancestors.
The trees can be stored with the texts and reused for later edits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.expressions import find_match_spans
from holdfast.llm.segment_tree import CHARACTERS, COUNT_DTYPE, TOKENS, SegmentTree
from holdfast.llm.tokens import Encoder, Vocabulary
from holdfast.operators.frames import spread

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
COUNT_FIELDS = dict.fromkeys(
    ("doc_id", "n_edits", "tokens_before", "n_tokens", "reencoded_chars"), pa.int64()
)
STATE_FIELDS = {"text": pa.string(), "token_tree": pa.binary()}

# Whether a position is a word boundary depends on the two characters after it.
CONTEXT_BEFORE = 2

# Email addresses, IPv4 addresses and phone numbers.
CONTACT_PATTERN = (
    r"(?<![\w.+-])(?:[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
    r"|\d{1,3}(?:\.\d{1,3}){3}\b"
    r"|(?:\+\d{1,3}[ -])?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}\b)"
)


def build_regex_edits(pattern: str, replacement: str) -> Column:
    """Build an array of edits that replace each regex match in ``text`` with ``replacement``."""
    matches = find_match_spans(col("text"), pattern)
    return transform(
        matches, lambda match: struct(match["start"], match["end"], lit(replacement))
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    edits: Column | None = None,
    trees: Column | None = None,
    keep_state: bool = False,
) -> DataFrame:
    """Count the tokens of each ``text`` before and after its ``edits``, an array of ``(start, end, replacement)``.

    Returns ``doc_id``, ``n_edits``, ``tokens_before``, ``n_tokens`` and ``reencoded_chars`` for each row. With
    ``keep_state``, also returns the edited ``text`` and its ``token_tree``. Pass that column as ``trees`` to a later
    call to encode only the edited regions. Other columns are ignored.

    Positions are end-exclusive code point offsets into the input text, clamped to its bounds. Edits are applied by
    start position, with ties in list order. An overlapping edit is trimmed to the range not already replaced. Null
    edits and edits with a null position are skipped. A null text, replacement or edit list is treated as empty, and a
    null tree is rebuilt. Rows are counted independently, even if their ids are null or duplicated. Empty input returns
    an empty result.
    """
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        lit(edits).cast(EDITS_TYPE).alias("edits"),
        lit(trees).cast("binary").alias("tree"),
    )
    schema = pa.schema(COUNT_FIELDS | STATE_FIELDS if keep_state else COUNT_FIELDS)
    return spread(input_df).mapInArrow(
        partial(_count_batch_tokens, vocabulary, schema), from_arrow_schema(schema)
    )


def _count_batch_tokens(
    vocabulary: Vocabulary, schema: pa.Schema, batches: Batches
) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in arrays.split_batches_by_size(batches):
        texts, stored_trees = arrays.to_strings(batch["text"]), arrays.to_byte_strings(
            batch["tree"]
        )
        leaf_counts = _compute_leaf_counts(
            encoder, [text for text, tree in zip(texts, stored_trees) if not tree]
        )
        trees = [
            SegmentTree.from_bytes(tree) if tree else SegmentTree.of(next(leaf_counts))
            for tree in stored_trees
        ]
        edits = [
            _get_disjoint_edits(doc_edits or [], len(text))
            for doc_edits, text in zip(batch["edits"].to_pylist(), texts)
        ]
        regions = [
            list(_find_edited_regions(*document))
            for document in zip(trees, texts, edits)
        ]

        tokens_before = [tree.total(TOKENS) for tree in trees]
        reencoded = _compute_leaf_counts(
            encoder, [text for doc_regions in regions for _, _, text in doc_regions]
        )
        for tree, doc_regions in zip(trees, regions):
            for first, last, _ in doc_regions:
                tree.assign(first, _distribute_words(next(reencoded), last - first + 1))

        columns = [
            batch["doc_id"],
            list(map(len, edits)),
            tokens_before,
            [tree.total(TOKENS) for tree in trees],
        ]
        columns.append(
            [sum(len(text) for _, _, text in doc_regions) for doc_regions in regions]
        )
        if len(schema) > len(columns):
            columns.append(
                [
                    _apply_edits(text, 0, len(text), doc_edits)
                    for text, doc_edits in zip(texts, edits)
                ]
            )
            columns.append([tree.to_bytes() for tree in trees])
        yield pa.record_batch(columns, schema)


def _compute_leaf_counts(encoder: Encoder, texts: list[str]) -> Iterator[np.ndarray]:
    """Return the per-word character and token counts for each text."""
    words = encoder.words(pa.array(texts, pa.string()))
    char_counts = np.add.reduceat(
        words.data & 0xC0 != 0x80, words.cuts[:-1], dtype=COUNT_DTYPE
    )
    leaves = np.column_stack([char_counts, words.token_counts])
    return (leaves[start:stop] for start, stop in pairwise(words.firsts))


def _get_disjoint_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    valid_edits = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    disjoint, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        disjoint.append((start, end, edit["replacement"] or ""))
    return disjoint


def _find_edited_regions(
    tree: SegmentTree, text: str, edits: list[tuple]
) -> Iterator[tuple[int, int, str]]:
    """Return (first leaf, last leaf, edited text) for each range of leaves affected by the edits."""
    if tree.total(CHARACTERS) != len(text):
        raise ValueError("A stored token tree does not belong to its text")
    regions = []
    for edit in edits:
        first, start, _ = tree.locate(max(edit[0] - CONTEXT_BEFORE, 0))
        last, _, stop = tree.locate(max(min(edit[1], len(text) - 1), 0))
        region_edits = []
        if regions and first <= regions[-1][1]:
            first, _, start, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append((first, last, start, stop, region_edits))
    return (
        (first, last, _apply_edits(text, start, stop, region_edits))
        for first, last, start, stop, region_edits in regions
    )


def _apply_edits(text: str, start: int, stop: int, edits: list[tuple]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:stop]])


def _distribute_words(word_sizes: np.ndarray, n_leaves: int) -> np.ndarray:
    """Distribute words evenly across ``n_leaves`` leaves, so that an edit never changes the shape of the tree."""
    leaves = np.zeros((n_leaves, 2), COUNT_DTYPE)
    np.add.at(
        leaves,
        np.arange(len(word_sizes)) * n_leaves // max(len(word_sizes), 1),
        word_sizes,
    )
    return leaves
