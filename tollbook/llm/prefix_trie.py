"""Build a prefix trie of conversations and compute the tokens saved by sharing each prefix.

Depths are split into fixed-height bands. Nodes on a band boundary are band roots, and form their
own trie, shallower by a factor of the band height. Both passes recurse on that trie, so the number
of rounds is logarithmic in the depth, and row replication is bounded by the band height:

- Top-down: a node's key is the hash of its band root's key and the turns after that root.
- Bottom-up: a node's totals are added to its ancestors within the band. Once a band root's totals
  are complete, they are propagated through the band above in the same way.

Turns are shuffled as digests. No task ever holds a whole conversation, or all conversations that
share a node.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.llm.frames import attach, let
from tollbook.operators.counting import find_duplicate_keys
from tollbook.operators.sequences import Sequences, running_sum
from tollbook.operators.skew import lookup_join
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package

_KEY_BYTES = 16
_ROOT_KEY = "X''"
_TURN_KEY = ["conv_id", "has_turn", "turn"]
_TOTAL_COLUMNS = ["n_nodes", "n_leaves", "saved_tokens"]
_ID_BATCH_BITS = 8


class Trie(NamedTuple):
    """The trie's `nodes`, and `ends`, which maps each `conv_id` to its terminal `node`.

    Each node has a `node` key that depends only on its turns, a `parent` key and a `depth`.
    `n_convs` counts the conversations with that prefix, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent's `conv_id`. `n_children` counts direct children. `n_nodes`,
    `n_leaves` and `saved_tokens` (tokens in turns that need no reprocessing) are subtree totals
    that include the node itself.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    token_count_expr: str = "octet_length(text)",
    band_height: int = 4,
) -> Trie:
    """Build a trie with one node per distinct conversation prefix, rooted at depth 0.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are ordered
    as in `number_turns`, and texts are compared without truncation. `conversations` may supply
    additional `conv_id` values; those without turns end at the root. With no conversations, the
    trie has no root. `token_count_expr` is a SQL expression for a turn's size, based on its `role`
    and `text`. `band_height` affects only the keys. `turns` is evaluated once, and again only if a
    conversation has duplicate turn numbers.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two turns high")
    digest_expr = _hash("concat(octet_length(role), ' ', role, text)")
    normalized = _normalize_turns(turns)
    columns = {"digest": digest_expr, "tokens": f"bigint({token_count_expr})"}
    hashed_turns = materialize(
        normalized.select(*_TURN_KEY, *aliased_columns(**columns)), "turns"
    )
    steps = materialize(
        _assign_turn_numbers(hashed_turns, normalized, columns), "steps"
    )
    level_depths = [steps.selectExpr("coalesce(max(depth), 0)").collect()[0][0]]
    while level_depths[-1] >= band_height:
        level_depths.append(ceil(level_depths[-1] / band_height))

    paths = _assign_node_keys(steps, band_height, len(level_depths))
    sources = (
        [steps] if conversations is None else [steps, conversations.select("conv_id")]
    )
    lengths = union_all(sources).filter("conv_id IS NOT NULL").groupBy("conv_id")
    lengths = materialize(
        lengths.agg(*aliased_columns(depth="coalesce(max(depth), 0)")), "lengths"
    )
    root_rows = with_columns(lengths, depth="0L", node=_ROOT_KEY, tokens="0L")
    paths = materialize(union_all([paths, root_rows]), "paths")
    ends = materialize(
        paths.join(lengths, ["conv_id", "depth"]).select("conv_id", "node"), "ends"
    )

    nodes = paths.groupBy("node", "lineage", "depth", "tokens")
    nodes = nodes.agg(*aliased_columns(conv_id="min(conv_id)", n_convs="count(*)"))
    nodes = with_columns(
        nodes.join(
            ends.groupBy("node").agg(*aliased_columns(n_ends="count(*)")),
            "node",
            "left",
        ),
        n_nodes="1L",
        n_leaves="IF(n_ends <=> n_convs, 1L, 0L)",
        saved_tokens="(n_convs - 1) * tokens",
    )
    return Trie(
        _compute_node_stats(
            materialize(nodes.drop("n_ends", "tokens"), "nodes"), len(level_depths)
        ),
        ends,
    )


def number_turns(turns: DataFrame, **columns: str) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, and `columns` derived from `role` and `text`.

    Turns are ordered by `turn` (nulls first), then by role and text (nulls treated as empty).
    Duplicate rows count as separate turns. Rows with a null `conv_id` are dropped.
    """
    normalized = _normalize_turns(turns)
    return _assign_turn_numbers(
        normalized.select(*_TURN_KEY, *aliased_columns(**columns)), normalized, columns
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to each node: the SHA-256 of the sorted, comma-separated ids ending there.

    Ids are concatenated in parallel in bounded chunks. Only the hash cannot be parallelised, so it
    streams through each node's chunks in order without buffering them.
    """
    ship_package(trie.ends.sparkSession)
    id_chunks = trie.ends.groupBy(
        "node", *aliased_columns(run=f"shiftright(conv_id, {_ID_BATCH_BITS})")
    )
    id_chunks = id_chunks.agg(
        *aliased_columns(
            ids="binary(array_join(sort_array(collect_list(conv_id)), ','))"
        )
    )
    sorted_chunks = (
        id_chunks.repartition("node").sortWithinPartitions("node", "run").drop("run")
    )
    digests = sorted_chunks.mapInArrow(_digest_runs, "node BINARY, ends_sha256 STRING")
    return trie.nodes.join(digests, "node", "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        *aliased_columns(has_turn="turn IS NOT NULL", turn="coalesce(turn, 0)"),
        *aliased_columns(role="coalesce(role, '')", text="coalesce(text, '')"),
    )


def _assign_turn_numbers(
    projected: DataFrame, normalized: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Number the `projected` turns, rereading role and text from `normalized` only for ties."""
    order_by = ["has_turn", "turn"]
    duplicate_keys = materialize(
        find_duplicate_keys(projected, _TURN_KEY).drop("count"), "tied"
    )
    if not duplicate_keys.isEmpty():
        order_by.append("tie_break")
        unique_turns = lookup_join(
            projected, duplicate_keys, _TURN_KEY, "left_anti", spread_by="*"
        )
        tied_turns = lookup_join(
            normalized, duplicate_keys, _TURN_KEY, "left_semi", spread_by="role, text"
        )
        tied_turns = tied_turns.select(
            *_TURN_KEY, *aliased_columns(tie_break="struct(role, text)", **columns)
        )
        projected = union_all([unique_turns, materialize(tied_turns, "ties")])
    numbered = Sequences.of(projected, ["conv_id"], order_by).preceding(
        earlier=running_sum("1L")
    )
    return numbered.rows().select(
        "conv_id", *aliased_columns(depth="earlier + 1"), *columns
    )


def _hash(expr: str) -> str:
    return f"unhex(left(sha2({expr}, 256), {2 * _KEY_BYTES}))"


def _assign_node_keys(
    steps: DataFrame, band_height: int, n_levels: int, level: int = 0
) -> DataFrame:
    """Replace each step's `digest` with its `node` key and that node's `lineage`.

    The lineage lists the node's ancestors within the band, starting at the band root. For a band
    root, it is followed by the node's lineage in the trie of band roots.
    """
    passthrough_columns = steps.drop("conv_id", "digest").columns
    step_expr = (
        f"struct(depth, digest, struct({', '.join(passthrough_columns)}) AS carried)"
    )
    bands = steps.groupBy(
        "conv_id", *aliased_columns(band=f"(depth - 1) DIV {band_height} + 1")
    )
    bands = bands.agg(*aliased_columns(steps=f"sort_array(collect_list({step_expr}))"))

    def build_key_expr(root_key: str, length: str) -> str:
        digests = f"slice(steps.digest, 1, {length})"
        seed = f"concat(X'{level:02x}', {root_key})"
        return _hash(
            f"aggregate({digests}, {seed}, (joined, digest) -> concat(joined, digest))"
        )

    if level + 1 < n_levels:
        bands = materialize(bands, "bands")
        # A conversation shorter than one band has no band root other than the trie root.
        band_steps = bands.filter(f"band > 1 OR size(steps) = {band_height}").select(
            "conv_id",
            *aliased_columns(
                depth="band", digest=build_key_expr(_ROOT_KEY, band_height)
            ),
        )
        band_roots = _assign_node_keys(
            band_steps, band_height, n_levels, level + 1
        ).withColumnRenamed("depth", "band")
        bands = bands.join(band_roots, ["conv_id", "band"], "left")
    else:
        bands = with_columns(
            bands, node="binary(NULL)", lineage="CAST(NULL AS ARRAY<ARRAY<BINARY>>)"
        )

    is_band_root = f"i = {band_height - 1}"
    nodes_expr = let(
        f"""transform(steps, (step, i) -> named_struct(
            'carried', step.carried,
            'node', path[i + 1],
            'lineage', concat(array(slice(path, 1, i + 1)), IF({is_band_root}, lineage, array()))
        ))""",
        top=f"coalesce(element_at(lineage[0], -1), {_ROOT_KEY})",
        keys=f"transform(steps, (_, i) -> IF({is_band_root}, node, {build_key_expr('top', 'i + 1')}))",
        path="array_prepend(keys, top)",
    )
    return bands.selectExpr("conv_id", f"inline({nodes_expr})").select(
        "conv_id", "carried.*", "node", "lineage"
    )


def _sum_descendant_totals(nodes: DataFrame, n_levels: int) -> DataFrame:
    """Sum the totals of all descendants for each non-leaf `node`."""
    band_totals = _aggregate_by_node(_explode_to_ancestors(nodes))
    if n_levels == 1:
        return band_totals
    band_totals = materialize(band_totals, "within-band")
    band_roots = nodes.filter("size(lineage) > 1").select("node", "lineage")
    band_roots = materialize(band_roots.join(band_totals, "node"), "band-roots")
    deeper_totals = _sum_descendant_totals(
        with_columns(band_roots, lineage=f"slice(lineage, 2, {n_levels})"), n_levels - 1
    )
    root_totals = band_roots.unionByName(
        band_roots.select("node", "lineage").join(deeper_totals, "node")
    )
    return _aggregate_by_node(
        band_totals.unionByName(_explode_to_ancestors(root_totals))
    )


def _explode_to_ancestors(nodes: DataFrame) -> DataFrame:
    return nodes.select(*aliased_columns(node="explode(lineage[0])"), *_TOTAL_COLUMNS)


def _aggregate_by_node(df: DataFrame, **aggregates: str) -> DataFrame:
    sums = {name: f"sum({name})" for name in _TOTAL_COLUMNS}
    return df.groupBy("node").agg(*aliased_columns(**sums, **aggregates))


def _compute_node_stats(nodes: DataFrame, n_levels: int) -> DataFrame:
    with_parents = with_columns(nodes, parent="element_at(lineage[0], -1)").drop(
        "lineage"
    )
    children = with_parents.filter("depth > 0").select(
        *aliased_columns(node="parent", is_child="true")
    )
    contributions = union_all(
        [
            with_parents.select("node", *_TOTAL_COLUMNS),
            _sum_descendant_totals(nodes, n_levels),
            children,
        ]
    )
    totals = _aggregate_by_node(contributions, n_children="count(is_child)")
    # A parent with only one conversation has the same `conv_id` as its child, so needs no lookup.
    shared_parents = nodes.filter("n_convs > 1").select(
        *aliased_columns(parent="node", parent_conv_id="conv_id")
    )
    node_stats = attach(
        with_parents.drop(*_TOTAL_COLUMNS).join(totals, "node"),
        shared_parents,
        ["parent"],
        "left",
        "node",
    )
    return node_stats.select(
        *("node", "parent", "conv_id", "depth"),
        *aliased_columns(
            parent_conv_id="IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL)"
        ),
        *("n_convs", "n_children", *_TOTAL_COLUMNS),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = sha256(next(chunks)[1])
        for _, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.record_batch(dict(zip(["node", "ends_sha256"], zip(*digest_batch))))
