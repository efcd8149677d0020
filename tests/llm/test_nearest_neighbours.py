from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import create_embeddings_df, with_conflicting_columns
from tests.support.results import in_order, rows_of
from tollbook.errors import DataError
from tollbook.llm.nearest_neighbours import find_nearest_neighbours, route_vectors
from tollbook.llm.vectors import quantize


def brute_force_neighbours(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        non_null_rows = [
            (vec_id, vector) for vec_id, vector in rows if None not in (vec_id, vector)
        ]
        return [
            row
            for row in non_null_rows
            if all(x is not None and abs(x) < inf for x in row[1])
        ]

    neighbours, candidates = [], filter_valid_rows(candidates)
    for query_id, query in filter_valid_rows(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return in_order(neighbours)


def generate_clustered_vectors(
    seed: int, n_vectors: int, n_clusters: int, max_noise: int
) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, 12))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    noise = rng.integers(-max_noise, max_noise + 1, (n_vectors, 12))
    points = centres[rng.integers(n_clusters, size=n_vectors)] + noise
    return list(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize(
    ("rows", "k", "tile_rows"),
    [
        (generate_clustered_vectors(1, 600, 9, 30), 5, None),
        (generate_clustered_vectors(2, 600, 600, 900), 3, 40),
        # Few distinct values, so that most scores tie.
        (
            list(
                enumerate(np.random.default_rng(3).integers(-1, 2, (400, 3)).tolist())
            ),
            12,
            64,
        ),
    ],
    ids=["clusters", "scattered", "ties"],
)
def test_search_matches_brute_force(scattered_spark, rows, k, tile_rows):
    vectors_df = create_embeddings_df(scattered_spark, rows, "BIGINT")
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, tile_rows
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows_of(result_df) == brute_force_neighbours(rows[::3], rows, k)


def test_handles_edge_case_vectors_and_ids(spark):
    vectors = [[1, 2], [1, 2], [0, 0], [], [-3], [1, 2, 3], [0.5] * 3000, None]
    vectors += [[None, 1], [nan, 1], [inf, 1], [-inf]]
    rows = [*enumerate(vectors), (0, [1, 2]), (0, [9, 9]), (None, [5, 5]), (-7, [2, 1])]
    vectors_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    assert rows_of(
        find_nearest_neighbours(vectors_df, vectors_df, k=50)
    ) == brute_force_neighbours(rows, rows, 50)
    assert rows_of(
        find_nearest_neighbours(vectors_df, vectors_df, k=1)
    ) == brute_force_neighbours(rows, rows, 1)


def test_finds_distant_neighbours_when_closest_rows_share_query_id(spark):
    rows = [*((1, [100, n]) for n in range(8)), (2, [-100, 0]), (3, [-100, 1])]
    result_df = find_nearest_neighbours(
        *(create_embeddings_df(spark, subset, "INT") for subset in (rows[:1], rows)),
        k=2
    )
    assert rows_of(result_df) == brute_force_neighbours(rows[:1], rows, 2)


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    vectors_df = create_embeddings_df(spark, [(1, [1.0]), (2, [0.0])])
    empty_df = create_embeddings_df(spark, [])
    for queries_df, candidates_df in [
        (empty_df, empty_df),
        (vectors_df, empty_df),
        (empty_df, vectors_df),
    ]:
        assert rows_of(find_nearest_neighbours(queries_df, candidates_df)) == []


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = [(n, [2**30 + n, 2**30 - n, n % 3]) for n in range(20)]
    vectors_df = create_embeddings_df(spark, rows, "BIGINT")
    assert rows_of(
        find_nearest_neighbours(vectors_df, vectors_df)
    ) == brute_force_neighbours(rows, rows, 5)
    overflow_df = create_embeddings_df(spark, [(1, [2**40]), (2, [2**40])], "BIGINT")
    with pytest.raises(DataError, match="overflow"):
        find_nearest_neighbours(overflow_df, overflow_df)


def test_replicates_candidates_only_to_relevant_groups(spark):
    vectors_df = create_embeddings_df(
        spark, generate_clustered_vectors(4, 4000, 8, 10), "INT"
    )
    routed_df, _, cells, _ = route_vectors(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, 120, 2048
    )
    [(replication_factor,)] = (
        routed_df.filter("NOT is_query").selectExpr("avg(size(groups))").collect()
    )
    assert len(set(cells.groups)) >= 7 and 1 <= replication_factor < 2.5


def test_handles_duplicate_vectors_spanning_multiple_tiles(scattered_spark):
    rows = [(n, [7, 7] if n % 3 else [n % 11, 5 - n % 7]) for n in range(900)]
    vectors_df = create_embeddings_df(scattered_spark, rows, "INT")
    assert rows_of(
        find_nearest_neighbours(vectors_df, vectors_df, 4, tile_rows=100)
    ) == brute_force_neighbours(rows, rows, 4)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors_df = create_embeddings_df(
        spark, enumerate([[0.3, -0.3], [nan], [None], None])
    )
    assert rows_of(vectors_df.selectExpr(quantize(4))) == [
        ([1, -2],),
        (None,),
        (None,),
        (None,),
    ]
