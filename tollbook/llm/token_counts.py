"""Exact token counts using a pretrained tokenizer, with long texts encoded in overlapping chunks.

Adjacent chunks are stitched only at a stable boundary, which must meet all of these conditions:

- Both encodings start a pre-token there. Tokens never span two pre-tokens.
- Both assign the same ids to the pre-tokens on either side, and neither touches a chunk edge.
- Its distance from both chunk edges exceeds the length of the longest special token, so no special
  token around it was split.
- Its character is not a combining mark, which normalisation could reorder or compose with an
  earlier character.

An overlap with no stable boundary is widened.
"""

import unicodedata
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.chunking import Chunking, ScanResult, stitch_chunks
from tollbook.llm.frames import sanitize_text
from tollbook.llm.vocabularies import ID_BYTES, VocabularyFile, load_tokenizer
from tollbook.llm.workers import apply_batch_udf


def count_tokens(
    docs: DataFrame,
    tokenizer_file: VocabularyFile,
    max_tokens: int = 2048,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes`, `n_tokens` and `over_limit` flag.

    `tokenizer_file` is a `.json` or `.model` file. No BOS or EOS token is added, and special tokens
    in the text are counted as the tokenizer library counts them. Null or empty text has zero
    tokens. Each input row produces one output row regardless of its id, and `chunking` does not
    affect the result. Text is never truncated, empty input returns an empty result, and other
    columns are ignored.
    """
    texts_df = docs.select("doc_id", *aliased_columns(text=sanitize_text()))
    short_df, long_df = chunking.divide(
        with_columns(texts_df, n_bytes="bigint(octet_length(text))")
    )
    token_count_col = apply_batch_udf(
        docs.sparkSession,
        partial(_count_batch_tokens, tokenizer_file),
        "BIGINT",
        "text",
    )
    long_counts_df = (
        stitch_chunks(
            long_df, partial(_scan_stable_boundaries, tokenizer_file), chunking
        )
        .groupBy("text_no", "doc_id", "n_bytes")
        .agg(*aliased_columns(n_tokens="sum(stop - first)"))
        .drop("text_no")
    )
    counts_df = short_df.select(
        "doc_id", "n_bytes", token_count_col.alias("n_tokens")
    ).unionByName(long_counts_df)
    return with_columns(counts_df, over_limit=f"n_tokens > {max_tokens}")


def _count_batch_tokens(file: VocabularyFile, texts: pa.Array) -> pa.Array:
    byte_lengths = pc.binary_length(load_tokenizer(file).encode(texts))
    return pc.divide(byte_lengths.cast(pa.int64()), ID_BYTES)


def _scan_stable_boundaries(file: VocabularyFile, chunk: str) -> ScanResult:
    tokenizer = load_tokenizer(file)
    ids, starts = tokenizer.encode_with_offsets(chunk)
    boundaries, context_slices = [], []
    for (_, prev_index), (offset, token_index), (_, next_index) in zip(
        starts[1:], starts[2:], starts[3:]
    ):
        is_interior = tokenizer.reach < offset < len(chunk) - tokenizer.reach
        if is_interior and not unicodedata.combining(chunk[offset]):
            boundaries.append((offset, token_index))
            context_slices.append(slice(prev_index, next_index))
    return ScanResult(
        len(ids), boundaries, lambda boundary_index: ids[context_slices[boundary_index]]
    )
