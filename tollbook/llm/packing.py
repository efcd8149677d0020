"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Run `tokenize_examples`, `split_oversized_examples`, `pack_pieces` and `assemble_sequences` in that
order. `pack_pieces` uses vector bin packing with the dot-product heuristic (Panigrahy et al.,
2011): it repeatedly adds the piece whose demands best match a sequence's remaining capacity.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.frames import let, unpack_row, sanitize_text, with_struct_fields
from tollbook.llm.vocabularies import ID_BYTES, VocabularyFile, load_tokenizer, pack_ids
from tollbook.llm.workers import apply_batch_udf
from tollbook.operators.numbering import with_row_numbers
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package


@dataclass(frozen=True)
class Limits:
    """The maximum number of tokens, segments (pieces) and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_examples(
    docs: DataFrame, tokenizer: VocabularyFile, eos_id: int, prompt: str | None = None
) -> DataFrame:
    """Tokenise each row into `doc_id`, packed `ids` and a count of leading `prompt_tokens`.

    `ids` concatenates the optional `prompt` column's tokens, which are excluded from the loss, the
    `text` tokens and `eos_id`. A null or empty text therefore yields a single token. Rows with a
    null or duplicate `doc_id` are separate examples. Texts are never truncated, empty input gives
    no examples, and other columns are ignored.
    """
    tokenized = apply_batch_udf(
        docs.sparkSession,
        partial(_tokenize, tokenizer, pack_ids([eos_id])),
        "STRUCT<ids: BINARY, prompt_tokens: BIGINT>",
        sanitize_text(),
        sanitize_text(prompt) if prompt else "''",
    )
    return with_struct_fields(docs, tokenized).select("doc_id", "ids", "prompt_tokens")


def split_oversized_examples(
    examples: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Split examples that exceed `limits` into as few pieces as possible, leaving the rest intact.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens`, packed `ids`, and a count of trailing
    `loss_tokens`.
    """
    last_prompt_split = f"prompt_tokens DIV {limits.tokens} * {limits.tokens}"
    first_text_split = f"least({last_prompt_split} + {limits.tokens}, prompt_tokens + {limits.loss_tokens})"
    step = min(limits.tokens, limits.loss_tokens)
    starts_expr = f"""concat(
        sequence(0L, prompt_tokens, {limits.tokens}),
        IF({first_text_split} < doc_tokens, sequence({first_text_split}, doc_tokens - 1, {step}), array())
    )"""
    piece_expr = f"""named_struct(
        'start', start,
        'length', stop - start,
        'loss_tokens', greatest(0, stop - greatest(start, prompt_tokens)),
        'ids', substring(packed, int(start * {ID_BYTES} + 1), int((stop - start) * {ID_BYTES}))
    )"""
    stops_expr = "array_append(slice(starts, 2, size(starts)), doc_tokens)"
    pieces_expr = let(
        f"zip_with(starts, {stops_expr}, (start, stop) -> {piece_expr})",
        packed="ids",
        starts=starts_expr,
    )
    with_token_counts = with_columns(examples, doc_tokens=f"length(ids) DIV {ID_BYTES}")
    return with_token_counts.selectExpr(
        "doc_id", "doc_tokens", f"inline({pieces_expr})"
    )


def pack_pieces(
    pieces: DataFrame, limits: Limits = Limits(), pool_size: int = 4096
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences from 0 without gaps.

    Pieces are ordered by hash and split into pools of `pool_size`, which are packed independently
    using only the piece sizes. Skewed ids and duplicate rows therefore cannot overfill a pool, and
    the result is independent of input partitioning. Ties go to the first piece in hash order.
    Sequence ids are unique but not consecutive. Existing `sequence_id` and `offset` columns are
    overwritten, and all other columns are preserved.
    """
    ship_package(pieces.sparkSession)
    key_columns = aliased_columns(
        piece_no="monotonically_increasing_id()",
        draw="xxhash64(doc_id, start, length, loss_tokens)",
    )
    keyed = pieces.select(F.struct("*").alias("row"), *key_columns)
    keyed = materialize(keyed, "pieces")
    sizes = keyed.select("piece_no", "draw", "row.length", "row.loss_tokens")
    numbered = with_row_numbers(sizes, ["draw", "piece_no"], "turn", start=0).drop(
        "draw"
    )
    assignments = numbered.groupBy(
        *aliased_columns(pool=f"turn DIV {pool_size}")
    ).applyInArrow(
        lambda pool: _pack_pool(pool, limits),
        "piece_no BIGINT, sequence_id BIGINT, offset BIGINT",
    )
    return unpack_row(keyed.join(assignments, "piece_no"), "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, limits: Limits = Limits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, padded `ids`, and `segments` for masking."""
    padding = f"X'{pack_ids([pad_id]).hex()}'"
    ordered_ids_expr = "listagg(ids) WITHIN GROUP (ORDER BY offset)"
    return packed_pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            ids=f"rpad({ordered_ids_expr}, {limits.tokens * ID_BYTES}, {padding})",
            segments="sort_array(collect_list(struct(offset, length, loss_tokens, doc_id, start)))",
        )
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices in insertion order.

    `demands` has one row per limit and one column per item. Demand and remaining capacity are
    normalised by `capacity`, and each limit is weighted by its mean demand, so that the tightest
    constraint has the most influence.
    """
    if (demands > capacity[:, None]).any():
        raise DataError(
            "a piece exceeds the limits of a sequence; cut it with the same limits"
        )
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        remaining_capacity = capacity.copy()
        feasible = unassigned.copy()
        items = []
        while feasible.any():
            best_item = int(
                np.where(feasible, remaining_capacity @ weighted, -1).argmax()
            )
            items.append(best_item)
            remaining_capacity -= demands[:, best_item]
            unassigned[best_item] = False
            feasible = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        bins.append(items)
    return bins


def _tokenize(
    file: VocabularyFile, end: bytes, texts: pa.Array, prompts: pa.Array
) -> pa.Array:
    prompt_ids, text_ids = map(load_tokenizer(file).encode, (prompts, texts))
    ids = pc.binary_join_element_wise(prompt_ids, text_ids, end, b"")
    prompt_tokens = pc.divide(pc.binary_length(prompt_ids).cast(pa.int64()), ID_BYTES)
    return pa.StructArray.from_arrays([ids, prompt_tokens], ["ids", "prompt_tokens"])


def _pack_pool(pool: pa.Table, limits: Limits) -> pa.Table:
    """Pack one pool. Each sequence's id is the row number (`turn`) of its first piece."""
    pool = pool.sort_by("turn")
    row_nos, lengths, loss_tokens = (
        pool[name].to_numpy() for name in ("turn", "length", "loss_tokens")
    )
    demands = np.array([lengths, np.ones_like(lengths), loss_tokens], float)
    sequence_ids = np.empty_like(row_nos)
    offsets = np.empty_like(row_nos)
    for items in pack_bins(demands, np.array(astuple(limits), float)):
        sequence_ids[items] = row_nos[items[0]]
        offsets[items] = lengths[items].cumsum() - lengths[items]
    return pa.table(
        {"piece_no": pool["piece_no"], "sequence_id": sequence_ids, "offset": offsets}
    )
