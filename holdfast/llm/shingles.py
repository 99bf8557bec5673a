"""Shingle sets: word n-grams represented as hash fingerprints."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.batches import to_byte_strings, lengths_to_offsets, concat_ranges

SHINGLE_WORDS = 5

# The remaining high bits of a long are reserved for the n-gram's frequency class.
FINGERPRINT_BITS = 57
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_words(
    texts: pa.Array, normalize: Callable[[bytes], bytes] = bytes.lower
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the per-text offsets into it.

    Texts are split on ASCII whitespace. Each distinct word is normalized once and dropped if the result is empty.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_encoded = word_lists.flatten().dictionary_encode()
    words = [normalize(word) for word in to_byte_strings(dict_encoded.dictionary)]
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word) if word else 0 for word in words], np.uint64
    )
    hashes = hashes[dict_encoded.indices.to_numpy()]
    nonempty_indices = np.flatnonzero(hashes)
    return hashes[nonempty_indices], np.searchsorted(
        nonempty_indices, word_lists.offsets.to_numpy()
    )


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram fingerprints as a flat array, with per-text offsets.

    A text with fewer than ``width`` words yields a single n-gram of all its words, whose fingerprint is unaffected by
    padding. A text with no words yields no n-grams.
    """
    lengths = np.diff(offsets)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    ngrams = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        ngrams += padded[position : position + len(ngrams)] * np.uint64(
            pow(HASH_MULTIPLIER, position + 1, 1 << 64)
        )

    counts = np.where(lengths > 0, lengths + padding - width + 1, 0)
    ngrams = ngrams[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    return _deduplicate_lists(
        (ngrams >> np.uint64(64 - FINGERPRINT_BITS)).view(np.int64),
        lengths_to_offsets(counts),
    )


def min_overlap[N: (int, np.ndarray)](size: N, percent: int) -> N:
    """Return the minimum number of n-grams needed to cover ``percent`` of a set."""
    return -(-size * percent // 100)


def _deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
