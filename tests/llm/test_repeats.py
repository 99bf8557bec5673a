import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, repeats
from holdfast.llm.repeats import remove_repeated_substrings
from holdfast.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
    table,
)
from tests.support import read_stored_rows


def brute_force_repeats(
    texts: list[str | None], window: int = 200
) -> list[tuple[int, int, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[n : n + window] for raw in encoded for n in range(len(raw) - window + 1)
    )
    results = []
    for raw in encoded:
        is_removed = np.zeros(len(raw), dtype=bool)
        for n in range(len(raw) - window + 1):
            if counts[raw[n : n + window]] > 1:
                is_removed[n : n + window] = True
        num_spans = sum(removed for removed, _ in groupby(is_removed.tolist()))
        results.append(
            (len(raw), num_spans, np.frombuffer(raw, np.uint8)[~is_removed].tobytes())
        )
    return results


def summary(result_df) -> list[tuple]:
    return collect_by_doc_id(
        result_df.selectExpr("*", "size(spans) AS n_spans"),
        "n_bytes",
        "n_spans",
        "kept",
    )


# Force hash collisions: with base 1 all anagrams collide, and base -1 (mod 2**64) is nearly as weak.
@pytest.mark.parametrize("base", [HASH_BASE, 1, 2**64 - 1])
@settings(deadline=None, database=None)
@given(st.text("ab\x00", min_size=2, max_size=70), st.integers(1, 69))
def test_suffix_sort_is_exact_despite_hash_collisions(base, text, split):
    raw, starts = text.encode(), np.arange(len(text))
    group_offsets = np.unique([0, min(split, len(raw)), len(raw)])
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(raw, np.uint8), starts, len(raw) - starts, group_offsets, base
    )
    for low, high in pairwise(group_offsets):
        suffixes = [raw[start:] for start in suffix_array[low:high]]
        assert suffixes == sorted(raw[start:] for start in range(low, high))
        assert lcp_array[low:high].tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
        ]


def test_removal_matches_brute_force_with_frequent_passages_and_texts_exceeding_scan_size(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 8)
    monkeypatch.setattr(repeats, "SCAN_BYTES", 5000)
    passage = generate_text(1, 70)
    line = generate_text(2, 20)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "é" * 5000,
        "la " * 900 + generate_text(4, 60),
        long_text,
        long_text[70_000:70_200],
    ]
    texts += [
        long_text[:199],
        long_text[500:650],
        long_text[650:800],
        f"{generate_text(5, 50)}|{generate_text(5, 50)}",
        *[generate_text(6, 90)] * 20,
    ]
    texts += [
        f"{generate_text(seed % 40, 12)} {mutate_text(passage, seed, seed % 2)} {generate_text(seed, 9)}"
        for seed in range(100, 160)
    ]
    texts += [
        f"{generate_text(seed % 50, 8)} {line} {generate_text(seed % 45 + 50, 8)}"
        for seed in range(200, 290)
    ]
    assert summary(
        remove_repeated_substrings(documents(spark, texts))
    ) == brute_force_repeats(texts)


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_match_brute_force_on_binary_alphabet(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 32)
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)] + [
        "c"
    ]
    assert summary(
        remove_repeated_substrings(documents(spark, texts), window)
    ) == brute_force_repeats(texts, window)


def test_deduplicates_rows_and_handles_empty_table(spark):
    text = generate_text(0, 100)
    docs = table(
        spark, [(1, text), (1, text), (None, text)], "doc_id bigint, text string"
    )
    assert summary(remove_repeated_substrings(docs)) == [(len(text), 0, text.encode())]
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force_repeats(
        [row["text"] for row in read_stored_rows(small_dir, "documents")]
    )
    actual = collect_by_doc_id(
        queries.suffix_array_dedup(spark, small_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == [
        (
            size,
            size - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, num_spans, kept_bytes in expected
    ]
