"""Near-duplicate vector detection using an exact range join on the unit sphere.

On the unit sphere, a cosine threshold is equivalent to a radius. Pivots partition the vectors, and
the triangle inequality determines which of them must be replicated to other partitions:

- The vectors within half the radius of a pivot form its core. They all match one another, so a
  dense cluster of near-duplicates is counted without pairwise comparison. Pivots are too far apart
  for two cores to match, and a core only receives replicas from within 1.5 radii of its pivot.
- Any other vector is assigned to the cell of the nearest of the first few pivots. If two vectors
  lie on either side of a boundary, their distances to it add up to no more than that between them.
  So one vector of any matching pair is within half the radius of the boundary, and only those
  vectors are replicated across it.

A vector is a primary in its own partition (`home`) and a replica in any others (`visits`). Cores
and cells are joined independently, the large ones in tiles of bounded size. A tile emits each
vector's degree and one connected vector, never the matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.components import find_component_roots, with_component_ids
from tollbook.llm.frames import attach
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    " AND exists(embedding, x -> x != 0)"
)
_DIGEST = "named_struct('high', xxhash64(1, embedding), 'low', xxhash64(2, embedding))"
_ROUNDING_TOLERANCE = 1e-7
_BATCH_ROWS = 256

# Vector elements per block of primaries, and how many times larger a block of replicas is.
_BLOCK_VALUES = 1 << 20
_VISITOR_RATIO = 8
_MAX_BLOCK_ROWS = 1 << 14
_MIN_CELLS = 8


class PivotPartitioning(NamedTuple):
    """Partition layout: cell ids index the first `n_cells` pivots, then each pivot has a core id."""

    pivots: np.ndarray
    n_cells: int
    radius: float


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    tile_rows: int | None = None,
    max_pivots: int = 2048,
) -> DataFrame:
    """Match all vectors whose cosine similarity, in double precision, is at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches), `component_id`
    (the minimum id in its connected component) and `kept` (whether it has that id). Vectors that
    are null, empty or zero, or contain a null or non-finite element, match nothing, and vectors of
    different lengths never match. Duplicate rows match each other. A row with a null id matches as
    usual but is never kept. Vectors may be of any length. Empty input gives an empty result; other
    columns are ignored.

    At most `max_pivots` vectors are sampled as pivots. A cell's primaries are joined `tile_rows` at
    a time, by default fewer the longer the vectors are. Neither setting changes the result.
    """
    ship_package(vectors.sparkSession)
    keyed = vectors.select(
        "vec_id",
        "embedding",
        *aliased_columns(digest=f"IF({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL)"),
    )
    distinct_df = keyed.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    distinct_df = with_columns(
        distinct_df.agg(*aliased_columns(copies="count(*)")),
        node="monotonically_increasing_id()",
    )
    distinct_df = materialize(distinct_df, "vectors")
    matches = materialize(
        _find_edges(distinct_df, threshold, tile_rows, max_pivots), "links"
    )

    degrees = matches.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    match_counts = distinct_df.join(degrees, "node", "left")
    match_counts = match_counts.select(
        "digest", "node", *aliased_columns(n_links="coalesce(links, 0) + copies - 1")
    )
    df = materialize(keyed.drop("embedding"), "digests")
    df = materialize(
        attach(df, match_counts, ["digest"], "left", "vec_id").drop("digest"), "nodes"
    )
    edges = (
        matches.filter("node != linked_to")
        .selectExpr("node AS a", "linked_to AS b")
        .distinct()
    )
    return with_component_ids(df, "vec_id", edges).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "coalesce(vec_id = component_id, false) AS kept",
    )


def _find_edges(
    distinct_df: DataFrame, threshold: float, tile_rows: int | None, max_pivots: int
) -> DataFrame:
    """Return rows of `node`, partial degree `links` (counting duplicates) and a connected node."""
    [(n_vectors, max_dimensions)] = distinct_df.selectExpr(
        "count(*)", "max(size(embedding))"
    ).collect()
    tile_rows = tile_rows or min(
        ceil(_BLOCK_VALUES / (max_dimensions or 1)), _MAX_BLOCK_ROWS
    )
    radius = sqrt(max(2 - 2 * threshold, 0))
    pivots = _sample_pivots(distinct_df, max_pivots, apart=2 * radius)
    # More cells mean more replicas, so target half a block per cell: the largest average size at
    # which most cells still fit in one block.
    n_cells = min(max(ceil(2 * n_vectors / tile_rows), _MIN_CELLS), len(pivots))
    assigned = _with_cells(
        distinct_df.drop("digest"), PivotPartitioning(pivots, n_cells, radius)
    )
    tiles = _replicate_to_tiles(assigned, n_cells, tile_rows)
    tile_edges = tiles.groupBy(
        "dimensions", "cell", "host_block", "guest_block"
    ).applyInArrow(
        lambda tile: _join_tile(tile, threshold),
        "node BIGINT, links BIGINT, linked_to BIGINT",
    )
    return tile_edges.unionByName(
        _find_core_edges(assigned.filter(f"home >= {n_cells}"))
    )


def _sample_pivots(distinct_df: DataFrame, max_pivots: int, apart: float) -> np.ndarray:
    """Sample pivots deterministically, filtered so that all pairwise distances exceed `apart`."""
    sample = (
        distinct_df.orderBy("digest").limit(max_pivots).select("embedding").toArrow()
    )
    candidates = _normalize_vectors(sample["embedding"].combine_chunks())
    too_close = (
        candidates @ candidates.T >= _distance_to_cosine(apart) - _ROUNDING_TOLERANCE
    )
    selected = []
    for i in range(len(candidates)):
        if not too_close[i, selected].any():
            selected.append(i)
    return candidates[selected]


def _distance_to_cosine(distance: float) -> float:
    return 1 - distance**2 / 2


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix of L2-normalized rows, zero-padding the shorter vectors."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    # Scale first so that squaring very large or small elements does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cells(vectors: DataFrame, partition: PivotPartitioning) -> DataFrame:
    """Add `dimensions`, `home` (primary partition) and `visits` (replicas), then materialize."""
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("home INT, visits ARRAY<INT>")]
    )
    assigned = vectors.mapInArrow(partial(_assign_cells, partition), schema)
    return materialize(with_columns(assigned, dimensions="size(embedding)"), "cells")


def _assign_cells(
    partition: PivotPartitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots, n_cells, radius = partition
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[:n_cells] @ pivots[:n_cells].T, 0)
    )
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            vectors = _normalize_vectors(chunk["embedding"])
            shared_dims = min(vectors.shape[1], pivots.shape[1])
            cosines = vectors[:, :shared_dims] @ pivots[:, :shared_dims].T
            cell = cosines[:, :n_cells].argmax(axis=1)
            # Distance to a boundary is the cosine gap divided by the distance between its pivots.
            cosine_gaps = (
                cosines[:, :n_cells].max(axis=1, keepdims=True) - cosines[:, :n_cells]
            )
            near_cell = (
                cosine_gaps <= pivot_distances[cell] * radius / 2 + _ROUNDING_TOLERANCE
            )
            near_cell[np.arange(len(cell)), cell] = False
            near_core = (
                cosines >= _distance_to_cosine(1.5 * radius) - _ROUNDING_TOLERANCE
            )
            in_core = (
                cosines.max(axis=1)
                >= _distance_to_cosine(radius / 2) + _ROUNDING_TOLERANCE
            )
            primary_cell = np.where(in_core, n_cells + cosines.argmax(axis=1), cell)
            replica_mask = np.hstack([near_cell, near_core]) & ~in_core[:, None]
            replica_cells = pa.array(map(np.flatnonzero, replica_mask)).cast(
                pa.list_(pa.int32())
            )
            chunk = chunk.append_column("home", pa.array(primary_cell, pa.int32()))
            yield chunk.append_column("visits", replica_cells)


def _find_core_edges(members: DataFrame) -> DataFrame:
    core_keys = ["dimensions", "home"]
    members = members.select(*core_keys, "node", "copies")
    core_stats = members.groupBy(*core_keys).agg(
        *aliased_columns(total="sum(copies)", linked_to="min(node)")
    )
    matched = attach(members, core_stats, core_keys, "inner", "node").filter(
        "total > copies"
    )
    return matched.selectExpr("node", "total - copies AS links", "linked_to")


def _replicate_to_tiles(assigned: DataFrame, n_cells: int, tile_rows: int) -> DataFrame:
    """Replicate each vector to the tiles where it is on the build side, the probe side or both.

    A cell's primaries fill its first blocks and its replicas the rest. A tile joins one block of
    primaries (the build side, `host_block`) with itself or a later block (the probe side,
    `guest_block`). In a core, primaries are joined only with replicas.
    """
    memberships = with_columns(assigned, cell="explode(array_append(visits, home))")
    # A tile needs only its build side's replicas in lower cells, where those pairs are counted.
    memberships = with_columns(
        memberships,
        visits="IF(cell = home, filter(visits, other -> other < home), array())",
    )
    block_counts = memberships.groupBy("dimensions", "cell").agg(
        *aliased_columns(
            resident_blocks=f"ceil(count_if(cell = home) / {tile_rows})",
            visitor_blocks=f"ceil(count_if(cell != home) / {tile_rows * _VISITOR_RATIO})",
        )
    )
    active_cells = block_counts.filter(
        f"resident_blocks > 0 AND (cell < {n_cells} OR visitor_blocks > 0)"
    )
    first_paired_block = f"IF(cell = home AND cell >= {n_cells}, resident_blocks, 0)"
    last_paired_block = "resident_blocks + IF(cell = home, visitor_blocks, 0) - 1"
    block_pairs = with_columns(
        attach(memberships, active_cells, ["dimensions", "cell"], "inner", "node"),
        block="IF(cell = home, pmod(xxhash64(node), resident_blocks),"
        " resident_blocks + pmod(xxhash64(node), visitor_blocks))",
        partner=f"explode(sequence({first_paired_block}, {last_paired_block}))",
    )
    tiled = with_columns(
        block_pairs,
        host_block="least(block, partner)",
        guest_block="greatest(block, partner)",
    )
    return tiled.drop("resident_blocks", "visitor_blocks", "partner")


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    build_rows = np.flatnonzero(block == tile["host_block"][0].as_py())
    probe_rows = np.flatnonzero(block == tile["guest_block"][0].as_py())
    for probe_idx, build_idx in _iter_similar_pairs(
        tile, probe_rows, build_rows, threshold
    ):
        np.add.at(degrees, probe_idx, copies[build_idx])
        np.add.at(degrees, build_idx, copies[probe_idx])
        roots = find_component_roots(len(tile), roots[probe_idx], roots[build_idx])[
            roots
        ]
    return pa.table(
        {"node": nodes, "links": degrees, "linked_to": nodes[roots]}
    ).filter(degrees > 0)


def _iter_similar_pairs(
    tile: pa.Table, probe_rows: np.ndarray, build_rows: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching (probe, build) row indices. No other tile yields the same pairs."""
    vectors = tile["embedding"].combine_chunks()
    primary_cell = tile["home"].to_numpy()
    replica_lists = tile["visits"].take(build_rows).combine_chunks()
    replica_cells = replica_lists.flatten().to_numpy()
    already_compared = np.zeros(
        (len(build_rows), max(primary_cell.max(), replica_cells.max(initial=0)) + 1),
        bool,
    )
    already_compared[
        pc.list_parent_indices(replica_lists).to_numpy(), replica_cells
    ] = True
    build_matrix = _normalize_vectors(vectors.take(build_rows)).T
    # Prefilter in single precision, which errs by less than this margin and prunes most probe rows.
    build_matrix_f32 = build_matrix.astype(np.float32)
    prefilter_threshold = threshold - (len(build_matrix) + 4) * float(
        np.finfo(np.float32).eps
    )
    is_self_join = tile["host_block"][0] == tile["guest_block"][0]
    for start in range(0, len(probe_rows), _BATCH_ROWS):
        probe_batch = probe_rows[start : start + _BATCH_ROWS]
        probe_matrix = _normalize_vectors(vectors.take(probe_batch))
        # In a self-join, compare each probe row only with the build rows after it.
        build_start = start if is_self_join else 0
        approx_cosines = (
            probe_matrix.astype(np.float32) @ build_matrix_f32[:, build_start:]
        )
        if is_self_join:
            approx_cosines[np.tril_indices(len(probe_batch))] = -np.inf
        if len(
            candidates := np.flatnonzero(
                approx_cosines.max(axis=1) >= prefilter_threshold
            )
        ):
            matches = np.flatnonzero(
                probe_matrix[candidates] @ build_matrix >= threshold
            )
            probe_idx, build_idx = np.divmod(matches, len(build_rows))
            probe_idx = probe_batch[candidates[probe_idx]]
            emit_mask = (
                probe_idx < build_rows[build_idx]
                if is_self_join
                else ~already_compared[build_idx, primary_cell[probe_idx]]
            )
            yield probe_idx[emit_mask], build_rows[build_idx[emit_mask]]
