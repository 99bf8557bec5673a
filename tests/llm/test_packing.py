import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.packing_plan import (
    PackingPattern,
    enumerate_packing_strategies,
    plan_patterns,
    solve_repeat_counts,
)
from holdfast.llm.tokens import TOKEN_ID
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import collect_sorted_rows, read_stored_rows


def filled(pieces: list[dict], id_column: str, offset_column: str) -> dict[int, int]:
    """Return the token count per document or sequence, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            piece[offset_column] == end_offsets[piece[id_column]]
            and piece["length"] > 0
        )
        end_offsets[piece[id_column]] += piece["length"]
    return dict(end_offsets)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_uses_each_piece_once_without_exceeding_capacity(counts):
    used_counts = Counter()
    for lengths, repeats in plan_patterns(np.array([0, *counts])):
        assert sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            used_counts[length] += repeats
    assert [used_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_least_squares_finds_optimal_plan_missed_by_greedy_packing():
    histogram = np.bincount([4, 3, 2], [2000, 2000, 2000], minlength=10).astype(
        np.int64
    )
    assert plan_patterns(histogram) == [PackingPattern((4, 3, 2), 2000)]


def test_repeat_counts_are_a_least_squares_optimum():
    histogram = np.random.default_rng(0).integers(1, 1000, 33) * (np.arange(33) > 0)
    strategies = enumerate_packing_strategies(histogram)
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=33)[1:] for strategy in strategies]
    )
    counts = solve_repeat_counts(strategies, histogram)
    negative_gradient = packing_matrix @ (histogram[1:] - counts @ packing_matrix)
    assert (
        counts.min() >= 0
        and negative_gradient.max() < 0.1
        and abs(negative_gradient[counts > 0]).max() < 0.1
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *[generate_text(1, 27)] * 60,
        *(generate_text(seed, seed) for seed in range(2, 90)),
    ]
    pieces = pack_documents(documents(spark, texts), vocabulary, window=128, end_id=7)
    sequences = sorted(assemble_sequences(pieces, window=128, pad_id=9).collect())
    unpacked = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID).tolist()
        assert set(token_ids[sequence.n_tokens :]) <= {9}
        for offset, doc_id, start, length in sequence.pieces:
            unpacked[doc_id][start] = token_ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        assert [
            token_id
            for start in sorted(unpacked[doc_id])
            for token_id in unpacked[doc_id][start]
        ] == [*encode(text), 7]
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(127 <= sequence.n_tokens <= 128 for sequence in sequences[:-1])
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_documents(documents(spark, texts).coalesce(1), vocabulary, 128, 7)
    )


@pytest.mark.parametrize(
    ("texts", "stored_ids"), [([], []), (["a"], [2]), (["a b"], [1024])]
)
def test_deduplicates_rows_and_pads_unless_length_is_power_of_two(
    spark, vocabulary, texts, stored_ids
):
    docs = table(
        spark,
        [(doc_id, text) for text in texts for doc_id in (1, 1, None)],
        "doc_id bigint, text string",
    )
    sequences = assemble_sequences(pack_documents(docs, vocabulary)).collect()
    assert [
        len(sequence.ids) // TOKEN_ID.itemsize for sequence in sequences
    ] == stored_ids


def test_query_packs_sample_corpus_with_high_utilization(spark, medium_dir, encode):
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], TOKEN_ID)
        for row in read_stored_rows(medium_dir, "documents")
    }
    pieces = queries.sequence_packing(spark, medium_dir).toArrow().to_pylist()
    for piece in pieces:
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    assert filled(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = list(filled(pieces, "sequence_id", "offset").values())
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.995 * 1024
