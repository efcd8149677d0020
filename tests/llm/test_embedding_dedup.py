from collections import Counter
from itertools import chain, combinations
from math import acos, cos, hypot, inf, isfinite, nan, sin, sumprod

import numpy as np
import pytest

from tests.llm.corpus import compute_component_ids, with_conflicting_columns
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.llm.embedding_dedup import find_near_duplicate_vectors
from tollbook.llm.queries import embedding_groups
from tollbook.sources.tables import create_literal_table


def create_vectors_df(spark, rows):
    return create_literal_table(
        spark, {"vec_id": "BIGINT", "embedding": "ARRAY<DOUBLE>"}, rows
    )


def brute_force_near_duplicates(
    rows: list[tuple], threshold: float = 0.95
) -> list[tuple]:
    unit_vectors = {
        i: [x / hypot(*vector) for x in vector]
        for i, (_, vector) in enumerate(rows)
        if vector and None not in vector and all(map(isfinite, vector)) and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and sumprod(unit_vectors[a], unit_vectors[b]) >= threshold
    ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = Counter(chain(*edges))
    return in_order(
        (
            vec_id,
            degrees[i],
            component_id,
            vec_id is not None and vec_id == component_id,
        )
        for i, (vec_id, component_id) in enumerate(
            zip(ids, compute_component_ids(ids, edges))
        )
    )


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.99), (6, 0.9)])
def test_counts_each_link_once_across_cells_and_tiles(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    random_points = rng.normal(size=(400, dimensions))
    dense_cluster = random_points[0] + rng.normal(scale=0.1, size=(200, dimensions))
    rows = list(
        enumerate(
            np.vstack([random_points, dense_cluster, random_points[:30]]).tolist()
        )
    )
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, rows), threshold, tile_rows=25, max_pivots=12
    )
    assert rows_of(result_df) == brute_force_near_duplicates(rows, threshold)


def test_compares_high_dimensional_vectors_without_truncation(spark):
    prefix = np.random.default_rng(8).normal(size=20_000).tolist()
    rows = [
        (vec_id, [*prefix, last_value])
        for vec_id, last_value in enumerate([0.0, 10.0, 500.0])
    ]
    actual = rows_of(find_near_duplicate_vectors(create_vectors_df(spark, rows)))
    assert (
        actual
        == brute_force_near_duplicates(rows)
        == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )


@pytest.mark.parametrize("tile_rows", [None, 10])
def test_links_dense_clusters_to_nearby_points_and_clusters(spark, tile_rows):
    rng = np.random.default_rng(5)
    angles = [0, 0.33, 0.66, 1.0, 2.0]
    centres = np.array([[cos(angle), sin(angle), 0, 0, 0] for angle in angles])
    noise_scale = rng.choice([0.01, 0.07, 0.2], size=(600, 1))
    points = centres[rng.integers(5, size=600)] + noise_scale * rng.normal(
        size=(600, 5)
    )
    rows = list(
        enumerate([*points.tolist(), *points[:40].tolist(), *points[:40, :4].tolist()])
    )
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, rows), tile_rows=tile_rows
    )
    assert rows_of(result_df) == brute_force_near_duplicates(rows)


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    n_rows = 300_000
    embedding_expr = "array(1D, sin(id) / 20, cos(id * 0.37D) / 20) AS embedding"
    result_df = find_near_duplicate_vectors(
        spark.range(n_rows).selectExpr("id AS vec_id", embedding_expr)
    )
    assert rows_of(result_df.groupBy("n_links", "component_id").count()) == [
        (n_rows - 1, 0, n_rows)
    ]


def test_threshold_comparison_uses_double_precision(spark):
    angles = [0, acos(0.95 + 1e-12), -acos(0.95 - 1e-12)]
    rows = [(vec_id, [cos(angle), sin(angle)]) for vec_id, angle in enumerate(angles)]
    result_df = find_near_duplicate_vectors(create_vectors_df(spark, rows))
    assert rows_of(result_df) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_handles_edge_case_vectors_and_ids(strained_spark):
    invalid_vectors = 2 * [None, [], [0, 0], [-0.0, 0], [1, None], [nan, 1], [inf, 1]]
    valid_vectors = [
        [1, 0],
        [1, 0],
        [5, 0],
        [1e200, 1e199],
        [1e-200, 3e-201],
        [1, 0.6],
        [-1, 0],
        [0, 1],
    ]
    rows = list(
        enumerate([*invalid_vectors, *valid_vectors, [1, 0, 0], [1, 0, 0.1], [2]])
    )
    rows += [rows[-1], (None, [1, 0]), (None, [0, -1]), (rows[-1][0], [-1, 0.1])]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_vectors_df(strained_spark, rows)), tile_rows=2
    )
    assert rows_of(result_df) == brute_force_near_duplicates(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample, "embeddings")
    ]
    assert rows_of(embedding_groups(spark, sample)) == brute_force_near_duplicates(rows)
