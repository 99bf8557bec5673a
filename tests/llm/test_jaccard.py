import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard, queries, queries_sql
from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.components import connected_components
from holdfast.llm.prefix_tree import find_similar_sets
from holdfast.llm.scratch import ScratchDirectory
from holdfast.operators.frames import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
    table,
)
from tests.support import assert_results_equal, collect_sorted_rows, run_sql

SETS = st.sets(st.integers(0, 12), min_size=1)


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    words_by_doc = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in words_by_doc
    ]
    roots, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, shingles), roots, degrees))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(SETS, min_size=1, max_size=12), st.integers(1, 100), st.integers(1, 20))
def test_prefix_tree_matches_brute_force(sets, threshold_percent, scale):
    sets = [
        {element * scale + n for element in elements for n in range(scale)}
        for elements in sets
    ]
    sizes = np.array([len(elements) for elements in sets])
    set_ids = np.arange(len(sets))
    values = np.concatenate([sorted(elements) for elements in sets])
    actual = find_similar_sets(
        values, lengths_to_offsets(sizes), sizes, set_ids, set_ids, threshold_percent
    )
    pairs = combinations(set_ids, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    assert (
        sorted(
            (set_id, match_id) for set_id, match_ids in actual for match_id in match_ids
        )
        == expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_match_brute_force_with_sharded_blocks_and_hot_ngrams(
    spark, monkeypatch, count_links
):
    limits = {"SHARD_SETS": 4, "PROBED_SHARE": 0.5, "HOT_HOLDERS": 50}
    for name, value in limits.items():
        monkeypatch.setattr(jaccard, name, value)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    edit_chain = [generate_text(4, 100)]
    for step in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        long_text,
        mutate_text(long_text, 0, 900),
        base_text.upper(),
        *[base_text] * 30,
    ]
    texts += [mutate_text(base_text, seed, seed % 5) for seed in range(70)]
    texts += [f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 160)]
    random.Random(0).shuffle(texts)
    clusters = jaccard.cluster_near_duplicates(
        documents(spark, texts), count_links=count_links, bucket_grams=30_000
    )
    assert collect_by_doc_id(clusters, *clusters.columns[1:]) == [
        row if count_links else row[:2] for row in brute_force_clusters(texts)
    ]


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    rows += [
        (5, None),
        (6, None),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, "first"),
        (8, "second"),
    ]
    docs = table(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", "map('a', 1) AS `meta.data`"
    )
    deduplicated_docs = jaccard.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_rows(deduplicated_docs.select("doc_id", "text")) == [
        rows[0],
        *rows[2:6],
        (7, "twice"),
        (8, "second"),
    ]


def test_empty_table_has_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (200, leaf) for leaf in range(100, 120)
    ]
    with ScratchDirectory(spark, "test") as scratch:
        roots = dict(
            collect_sorted_rows(
                connected_components(
                    create_literal_df(spark, edges, "node long, root long"), scratch
                )
            )
        )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_results_equal(
        queries.jaccard_join(spark, medium_dir),
        run_sql(medium_dir, queries_sql.JACCARD_JOIN_SQL),
    )
