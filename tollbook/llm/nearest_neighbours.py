"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all candidates onto a sphere, which reduces maximum inner product search
to Euclidean nearest neighbour search (Bachrach et al., 2014). The join then has five steps:

1. Assign each query and candidate to the Voronoi cell of its nearest pivot.
2. Summarise each cell by its maximum query distance and the radius containing k + 1 candidates.
3. Derive each cell's search radius from the summaries using the triangle inequality: no query in
   the cell has a neighbour farther from the pivot.
4. Group nearby cells, and replicate a candidate only to groups whose search radii cover it.
5. Search each group independently in tiles of bounded size, and merge the per-tile top-k results.

Distances are only used for pruning. Scores are computed from the original vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, inf, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tollbook import settings
from tollbook.errors import DataError
from tollbook.functions.columns import array, with_columns, aliased_columns
from tollbook.llm.vectors import as_matrix, split_batches, is_finite
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package

# Allows for rounding error in unit-sphere distances, so that tied neighbours are never pruned.
_ROUNDING_TOLERANCE = 1e-5
_TILE_VALUES = 1 << 22
_PIVOT_VALUES = 1 << 20
_SCORES_PER_BATCH = 1 << 21
_MIN_GROUPS = 4
_ROUTED_SCHEMA = "row_no BIGINT, is_query BOOLEAN, vec_id BIGINT, cell INT, packed BINARY, groups ARRAY<INT>"


class VectorSpace(NamedTuple):
    """The maximum vector dimension (`width`) and maximum candidate norm (the sphere's `radius`).

    Components are serialised as `stored`, the narrowest dtype that fits them, and multiplied as
    `computed`, which is exact for integers.
    """

    width: int
    radius: float
    stored: np.dtype
    computed: type

    def lift(self, vectors: np.ndarray, is_query: np.ndarray | bool) -> np.ndarray:
        """Map candidates onto the unit sphere, and queries onto its equator."""
        vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        scales = np.where(is_query, norms, self.radius).clip(np.finfo(np.float64).tiny)
        extra_coords = np.where(
            is_query, 0, np.sqrt((1 - (norms / scales) ** 2).clip(0))
        )
        return np.column_stack([vectors / scales[:, None], extra_coords])


class CellIndex(NamedTuple):
    """The pivot, search radius (`reaches`) and group of each Voronoi cell."""

    pivots: np.ndarray
    reaches: np.ndarray
    groups: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    tile_rows: int | None = None,
    max_pivots: int = 2048,
) -> DataFrame:
    """Find each query row's top `k` candidates by inner product, excluding its own `vec_id`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and a
    query with fewer than `k` candidates gets them all. If both tables hold integer vectors, scores
    are exact longs, and `DataError` is raised if they could overflow. Otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may
    have any dimension; shorter and empty ones are zero-padded. Duplicate rows are treated as
    separate queries or candidates. Empty input gives an empty result, and all other columns are
    ignored.

    At most `max_pivots` queries are sampled as pivots. Each task compares about `tile_rows` queries
    with as many candidates; the default shrinks as the dimension grows. Neither affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    routed, space, cells, tile_rows = route_vectors(
        queries, candidates, k, tile_rows, max_pivots
    )
    score_type = "BIGINT" if space.stored.kind == "i" else "DOUBLE"
    tile_top_k = _replicate_to_tiles(routed, tile_rows).groupBy(
        "group", "query_block", "block"
    )
    tile_top_k = tile_top_k.applyInArrow(
        lambda tile: _search_tile(tile, space, cells, k),
        f"row_no BIGINT, query_id BIGINT, vec_id BIGINT, score {score_type}",
    )
    rank = aliased_columns(
        rank="row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)"
    )
    return tile_top_k.select("query_id", *rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def route_vectors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int | None,
    max_pivots: int,
) -> tuple[DataFrame, VectorSpace, CellIndex, int]:
    """Return the vectors with their target `groups`, plus the space, cell index and tile size."""
    ship_package(queries.sparkSession)
    vectors = _select_valid_vectors(queries, True).unionByName(
        _select_valid_vectors(candidates, False)
    )
    vectors = materialize(
        with_columns(vectors, row_no="monotonically_increasing_id()"), "vectors"
    )
    space, n_queries = _compute_vector_stats(vectors)
    tile_rows = tile_rows or ceil(_TILE_VALUES / space.width)
    n_pivots = min(
        max_pivots, ceil(2 * sqrt(n_queries)), ceil(_PIVOT_VALUES / space.width)
    )
    pivots = _sample_pivots(vectors, space, n_pivots)
    query_counts, search_radii = _compute_cell_bounds(vectors, space, pivots, k)
    queries_per_group = min(tile_rows, ceil(n_queries / _MIN_GROUPS))
    cells = CellIndex(
        pivots, search_radii, _group_cells(pivots, query_counts, queries_per_group)
    )
    routed = vectors.mapInArrow(partial(_route_batches, space, cells), _ROUTED_SCHEMA)
    return materialize(routed, "routed"), space, cells, tile_rows


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    valid = df.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite()}"
    )
    return valid.select(
        *aliased_columns(is_query=is_query, vec_id="bigint(vec_id)"), "embedding"
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[VectorSpace, int]:
    """Return the `VectorSpace` covering all vectors, and the number of queries."""
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    [(n_queries, width, max_query_norm, radius)] = (
        with_columns(vectors, length=norm_expr)
        .selectExpr(
            "count_if(is_query)",
            "greatest(max(size(embedding)), 1)",
            "coalesce(max(IF(is_query, length, 0)), 0)",
            "coalesce(max(IF(is_query, 0, length)), 0)",
        )
        .collect()
    )
    element_type = vectors.schema["embedding"].dataType.elementType
    is_integral = isinstance(element_type, IntegralType)
    max_score = max_query_norm * radius * (1 + _ROUNDING_TOLERANCE)
    if not max_score < (2**63 if is_integral else inf):
        raise DataError(
            "the vectors are so long that their inner products could overflow"
        )
    if is_integral:
        storage_dtype = np.min_scalar_type(
            -min(int(max(max_query_norm, radius)) + 2, 2**63)
        )
    else:
        storage_dtype = np.dtype(
            np.float32 if element_type.typeName() == "float" else np.float64
        )
    # Doubles multiply far faster than longs, and are exact for integers of up to 53 bits.
    compute_dtype = np.int64 if is_integral and max_score >= 2**53 else np.float64
    return VectorSpace(width, radius, storage_dtype, compute_dtype), n_queries


def _sample_pivots(vectors: DataFrame, space: VectorSpace, n_pivots: int) -> np.ndarray:
    """Return the distinct directions of a deterministic query sample, with at least one pivot."""
    sample = (
        vectors.filter("is_query")
        .orderBy(*aliased_columns(draw="xxhash64(vec_id)"))
        .limit(n_pivots)
    )
    matrix = as_matrix(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(), space.width
    )
    return np.unique(
        space.lift(matrix if n_pivots else np.zeros((1, space.width)), True), axis=0
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(0))


def _assign_cells(
    space: VectorSpace, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max(space.width, len(pivots))):
        points = space.lift(
            as_matrix(batch["embedding"], space.width), np.array(batch["is_query"])
        )
        distances = _pairwise_distances(points, pivots)
        assignments = {
            "cell": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
        }
        yield pa.record_batch(
            {"is_query": batch["is_query"], "vec_id": batch["vec_id"], **assignments}
        )


def _compute_cell_bounds(
    vectors: DataFrame, space: VectorSpace, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and search radius. Collects one summary row per pivot.

    Among k + 1 distinct ids, at least k differ from a query's own. If they lie within r of a pivot
    and the query within u, its neighbours lie within r + u of it, so within r + 2u of the pivot.
    """
    assignments = vectors.mapInArrow(
        partial(_assign_cells, space, pivots),
        "is_query BOOLEAN, vec_id BIGINT, cell BIGINT, distance DOUBLE",
    )
    assignments = materialize(assignments, "located")
    rank_expr = "row_number() OVER (PARTITION BY cell ORDER BY distance, vec_id)"
    nearest = with_columns(
        assignments.filter("NOT is_query").distinct(), place=rank_expr
    )
    nearest = nearest.filter(f"place <= {k + 1}").drop("place")
    has_enough_candidates = f"count(DISTINCT vec_id) FILTER (WHERE NOT is_query) > {k}"
    aggregates = aliased_columns(
        size="count_if(is_query)",
        spread="max(IF(is_query, distance, 0))",
        radius=f"IF({has_enough_candidates}, max(IF(is_query, 0, distance)), double('Infinity'))",
    )
    cell_stats = (
        assignments.filter("is_query")
        .unionByName(nearest)
        .groupBy("cell")
        .agg(*aggregates)
    )
    query_counts = np.zeros(len(pivots))
    query_radii = np.zeros(len(pivots))
    candidate_radii = np.full(len(pivots), inf)
    for cell, *values in cell_stats.collect():
        query_counts[cell], query_radii[cell], candidate_radii[cell] = values
    search_radii = (
        (_pairwise_distances(pivots, pivots) + candidate_radii).min(axis=1)
        + 2 * query_radii
        + _ROUNDING_TOLERANCE
    )
    return query_counts, np.where(query_counts > 0, search_radii, -inf)


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, queries_per_group: int
) -> np.ndarray:
    """Assign group ids greedily, filling each group from the first unassigned cell outwards."""
    distances = _pairwise_distances(pivots, pivots)
    groups = np.full(len(pivots), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            distances[unassigned[0], unassigned].argsort(kind="stable")
        ]
        n_cells = np.searchsorted(query_counts[nearest].cumsum(), queries_per_group) + 1
        groups[nearest[:n_cells]] = groups.max() + 1
    return groups


def _route_batches(
    space: VectorSpace, cells: CellIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cell_order = cells.groups.argsort()
    _, group_starts = np.unique(cells.groups[cell_order], return_index=True)
    for batch in split_batches(batches, max(space.width, len(cells.pivots))):
        matrix = as_matrix(batch["embedding"], space.width, dtype=space.stored)
        is_query = np.array(batch["is_query"])
        distances = _pairwise_distances(space.lift(matrix, is_query), cells.pivots)
        cell_ids = distances.argmin(axis=1)
        cell_mask = cell_ids[:, None] == np.arange(len(cells.pivots))
        routing_mask = np.where(
            is_query[:, None], cell_mask, distances <= cells.reaches
        )
        routing_mask = np.logical_or.reduceat(
            routing_mask[:, cell_order], group_starts, axis=1
        )
        offsets = np.append(0, routing_mask.sum(axis=1).cumsum()).astype(np.int32)
        routing_columns = {
            "cell": cell_ids.astype(np.int32),
            "packed": pa.array(map(np.ndarray.tobytes, matrix), pa.binary()),
            "groups": pa.ListArray.from_arrays(
                offsets, routing_mask.nonzero()[1].astype(np.int32)
            ),
        }
        passthrough_columns = {
            name: batch[name] for name in ("row_no", "is_query", "vec_id")
        }
        yield pa.record_batch(passthrough_columns | routing_columns)


def _replicate_to_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Split each group into query and candidate blocks, and replicate rows to every block pair.

    Blocks are assigned by row hash, not by vector value, so identical vectors do not cause skew.
    """
    members = with_columns(routed, group="explode(groups)").drop("groups")
    aggregates = aliased_columns(
        queries="count_if(is_query)", candidates="count_if(NOT is_query)"
    )
    group_sizes = {
        group: counts
        for group, *counts in members.groupBy("group").agg(*aggregates).collect()
    }
    tasks_per_group = settings.get_shuffle_partitions(routed.sparkSession) // max(
        len(group_sizes), 1
    )
    grid_shapes = []
    for group in range(max(group_sizes, default=0) + 1):
        n_queries, n_candidates = group_sizes.get(group, (0, 0))
        # Use spare tasks only while replicating the queries costs less than the rest of the work.
        n_blocks = max(
            ceil(n_candidates / tile_rows),
            min(tasks_per_group, n_candidates // (n_queries + 1)),
            1,
        )
        grid_shapes.append(
            f"({max(ceil(n_queries / tile_rows), 1)} AS high, {n_blocks} AS wide)"
        )
    tiled = with_columns(
        with_columns(members, shape=f"{array(grid_shapes)}[group]"),
        own="int(pmod(xxhash64(row_no), IF(is_query, shape.high, shape.wide)))",
        other="explode(sequence(0, IF(is_query, shape.wide, shape.high) - 1))",
    )
    tiled = with_columns(
        tiled, query_block="IF(is_query, own, other)", block="IF(is_query, other, own)"
    )
    return tiled.drop("shape", "own", "other")


def _search_tile(
    tile: pa.Table, space: VectorSpace, cells: CellIndex, k: int
) -> pa.Table:
    """Return each query's top-k in the tile, scoring only candidates within its search radius."""
    tile = tile.sort_by("vec_id")
    ids, cell_ids, row_nos = (
        tile[name].to_numpy() for name in ("vec_id", "cell", "row_no")
    )
    matrix = np.frombuffer(b"".join(tile["packed"].to_pylist()), space.stored).reshape(
        len(ids), -1
    )
    is_query = tile["is_query"].to_numpy()
    candidate_idx = np.flatnonzero(~is_query)
    points = space.lift(matrix[candidate_idx], False)

    matches = [(candidate_idx[:0], candidate_idx[:0], np.zeros(0, space.computed))]
    for cell in np.unique(cell_ids[is_query]):
        pivot = cells.pivots[cell]
        search_radius = cells.reaches[cell]
        if len(
            nearby_idx := candidate_idx[
                1 + pivot @ pivot - 2 * (points @ pivot) <= search_radius**2
            ]
        ):
            cell_query_idx = np.flatnonzero(is_query & (cell_ids == cell))
            candidates = matrix[nearby_idx]
            candidates = candidates.astype(space.computed).T
            batch_size = ceil(_SCORES_PER_BATCH / len(nearby_idx))
            for batch in np.split(
                cell_query_idx, range(batch_size, len(cell_query_idx), batch_size)
            ):
                scores = matrix[batch].astype(space.computed) @ candidates
                for query_idx, column_idx, top_scores in _select_top_k(
                    scores, ids[batch], ids[nearby_idx], k
                ):
                    matches.append(
                        (batch[query_idx], nearby_idx[column_idx], top_scores)
                    )
    query_idx, neighbour_idx, top_scores = map(np.concatenate, zip(*matches))
    top_scores = top_scores.astype(np.int64 if space.stored.kind == "i" else np.float64)
    return pa.table(
        {
            "row_no": row_nos[query_idx],
            "query_id": ids[query_idx],
            "vec_id": ids[neighbour_idx],
            "score": top_scores,
        }
    )


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, column indices and values of each row's top-k, skipping self-matches.

    `candidate_ids` must be sorted ascending, so ties go to the smallest id.
    """
    sentinel = -inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    for row, query_id in zip(scores, query_ids):
        row[
            candidate_ids.searchsorted(query_id) : candidate_ids.searchsorted(
                query_id, "right"
            )
        ] = sentinel
    rows = np.arange(len(scores))
    for _ in range(min(k, len(candidate_ids))):
        columns = scores.argmax(axis=1)
        row_max = scores[rows, columns]
        scores[rows, columns] = sentinel
        yield rows[row_max > sentinel], columns[row_max > sentinel], row_max[
            row_max > sentinel
        ]
