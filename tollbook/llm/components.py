"""Connected components of a graph of any size and shape.

In each iteration, every task contracts its edges into stars. A node that belongs to several stars
connects their centres, and those edges form the next iteration's graph. Centres are picked in a new
pseudo-random order each time, so even a long chain shrinks by a constant factor per iteration
(randomised contraction: Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.frames import attach
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package

# Half a million edges at Spark's default batch size.
_BATCHES_PER_BLOCK = 50


def with_component_labels(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add a `label` column that identifies the connected component of each row's `node`.

    `edges` has the endpoint columns `a` and `b`, both longs. A null node gets a null label. `df` is
    read more than once, and skewed nodes are salted by `id_column`.
    """
    labelled = attach(df, _compute_labels(edges), ["node"], "left", id_column)
    return with_columns(labelled, label="coalesce(label, node)")


def with_component_ids(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Like `with_component_labels`, but add `component_id`, the minimum id in the row's component.

    A row with a null node is its own component. Null ids are ignored, unless the component has no
    other ids.
    """
    labelled = with_component_labels(df, id_column, edges)
    aggregates = aliased_columns(least=f"min({id_column})", members="count(label)")
    min_ids = (
        labelled.groupBy("label").agg(*aggregates).filter("members > 1").drop("members")
    )
    joined = attach(labelled, min_ids, ["label"], "left", id_column)
    return with_columns(joined, component_id=f"coalesce(least, {id_column})").drop(
        "label", "least"
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges from `src` to `dst`."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _compute_labels(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each `node` in `edges` with its `label`, the representative node of its component."""
    stars = materialize(_contract_edges(edges, iteration), "stars")
    centres = stars.groupBy("node").agg(
        *aliased_columns(label="min(centre)", highest="max(centre)")
    )
    centres = materialize(centres, "centres")
    labels = centres.drop("highest")
    shared_nodes = centres.filter("label != highest")
    if shared_nodes.isEmpty():
        return labels
    remaining = stars.join(shared_nodes, "node").filter("centre != label")
    merged = _compute_labels(
        remaining.selectExpr("centre AS a", "label AS b").distinct(), iteration + 1
    )
    relabelled = attach(
        labels, merged.toDF("label", "merged"), ["label"], "left", "node"
    )
    return relabelled.selectExpr("node", "coalesce(merged, label) AS label")


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Repartition edges by node, splitting skewed partitions, and contract them into stars."""
    ship_package(edges.sparkSession)
    bidirectional = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = bidirectional.hint("rebalance", "a").sortWithinPartitions("a")
    ranked = with_columns(
        partitioned,
        rank_a=f"xxhash64({iteration}, a)",
        rank_b=f"xxhash64({iteration}, b)",
    )
    return ranked.mapInArrow(_build_star_edges, "node BIGINT, centre BIGINT")


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in batched(batches, _BATCHES_PER_BLOCK):
        a, b, rank_a, rank_b = map(np.asarray, pa.Table.from_batches(block).columns)
        # The hash of a single long is one-to-one, so a rank uniquely identifies a node.
        ranks = np.concatenate([rank_a, rank_b])
        _, first_indices, inverse_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        centres = nodes[find_component_roots(len(nodes), *np.split(inverse_indices, 2))]
        yield pa.record_batch({"node": nodes, "centre": centres})
