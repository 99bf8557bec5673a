import numpy as np

from holdfast.llm import queries, queries_sql, vector_search
from holdfast.llm.kd_tree import NO_SCORE, KDTree
from holdfast.llm.vector_search import quantize_vector, top_k_neighbors
from tests.llm.texts import table
from tests.support import INF, NAN, assert_results_equal, collect_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def rank_neighbors(query_id: int) -> list[tuple[int, int]]:
        return sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[n])), n)
            for n in vectors
            if n != query_id
        )

    return [
        (query_id, rank, n, -score)
        for query_id in query_ids
        for rank, (score, n) in enumerate(rank_neighbors(query_id)[:k], 1)
    ]


def test_kd_tree_prunes_most_nodes_and_more_with_min_score():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(float)
    tree = KDTree(np.arange(len(points)), points)
    query_ids = np.arange(20)
    _, ids, scores = tree.search(
        query_ids, points[query_ids], np.full(len(query_ids), NO_SCORE), 5
    )
    assert ids.tolist() == [
        row[2]
        for row in brute_force_top_k(dict(enumerate(points.tolist())), query_ids, 5)
    ]
    assert tree.scored_pairs < len(points) * len(query_ids) / 4

    baseline_scored_pairs, tree.scored_pairs = tree.scored_pairs, 0
    assert (
        tree.search(query_ids, points[query_ids], scores[4::5], 5)[1].tolist()
        == ids.tolist()
    )
    assert tree.scored_pairs < baseline_scored_pairs


def test_neighbors_match_brute_force_across_rounds_with_ties_and_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "SHARD_COORDINATES", 1200)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    random_vectors = np.random.default_rng(1).integers(-3, 4, (4000, 4)).tolist()
    vectors = {
        n: [3, 3, -3, 0] if n % 3 == 0 else vector
        for n, vector in enumerate(random_vectors)
    } | {100: [0, 0, 0, 0]}
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    neighbors_df = top_k_neighbors(vectors_df, vectors_df.filter("vec_id % 100 = 0"))
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(
        vectors, list(range(0, 4000, 100)), 5
    )


def test_handles_edge_case_vectors_and_dot_products_beyond_double_precision(spark):
    valid_vectors = {
        1: [2_000_000_001, 1],
        2: [2_000_000_001, 2],
        3: [2_000_000_001],
        4: [],
        5: [-1, -1, 7],
    }
    edge_case_rows = [
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**62, 1]),
        (5, [-2, 0]),
        (4, []),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_k_neighbors(vectors_df, vectors_df)
    ) == brute_force_top_k(valid_vectors, list(valid_vectors), 5)
    assert (
        top_k_neighbors(
            table(spark, [], VECTORS_SCHEMA), table(spark, [], VECTORS_SCHEMA)
        ).count()
        == 0
    )


def test_quantization_rounds_down_and_nulls_invalid_values(spark):
    embeddings_df = table(
        spark, [([0.5, -0.001, NAN, INF, None, 1e30],)], "embedding array<float>"
    )
    assert embeddings_df.select(quantize_vector("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_results_equal(
        queries.exact_top_k(spark, medium_dir),
        run_sql(medium_dir, queries_sql.EXACT_TOP_K_SQL),
    )
