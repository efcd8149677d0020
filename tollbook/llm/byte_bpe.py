"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

Chunks are pre-tokenised in parallel. The split pattern has no lookbehind, so once a chunk shares
a pre-token boundary with the previous chunk, all of its subsequent pre-tokens are correct.
Chunks are stitched at that boundary before BPE merges are applied.
"""

import re
import sys
from base64 import b64decode
from functools import cache, lru_cache, partial
from heapq import heappop, heappush
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.chunking import Chunking, ScanResult, stitch_chunks
from tollbook.llm.frames import sanitize_text, with_struct_fields
from tollbook.llm.vocabularies import ID_BYTES, PieceCache, VocabularyFile, pack_ids
from tollbook.llm.workers import apply_row_udf

# Split pattern of the published 50k vocabularies: {0} is letters, {1} numbers and {2} whitespace.
_SPLIT_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{0}{1}{2}]+|[{2}]+(?![^{2}])|[{2}]+"
)

_CACHE_BYTES = 72 << 20
_N_TOKENS = f"length(ids) DIV {ID_BYTES}"

# Delimits a chunk's serialised pre-tokens. It is encoded as 0xFF, which never occurs in UTF-8.
_SEPARATOR = "\udcff"


class PreTokeniser(NamedTuple):
    """Splits text with `narrow` (BMP characters only, much faster) or `wide` (all of Unicode)."""

    narrow: re.Pattern
    wide: re.Pattern

    def __call__(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.narrow if is_bmp_only else self.wide).findall(text)


def encode_documents(
    docs: DataFrame, ranks: VocabularyFile, chunking: Chunking = Chunking()
) -> DataFrame:
    """Encode texts with a `.tiktoken` rank file, returning `doc_id`, packed `ids` and `n_tokens`.

    Special tokens are treated as plain text. Null or empty text yields no ids. Each input row
    produces one output row regardless of its id, and `chunking` never affects the result. Texts are
    never truncated, empty input produces an empty result, and other columns are ignored.
    """
    short_docs, long_docs = chunking.divide(
        docs.select("doc_id", *aliased_columns(text=sanitize_text()))
    )
    encode = partial(_encode_text, ranks, pre_tokeniser())
    short_result = short_docs.withColumn(
        "ids", apply_row_udf(docs.sparkSession, encode, "BINARY", "text")
    )
    encoded = short_result.drop("text").unionByName(
        _encode_in_chunks(long_docs, ranks, chunking)
    )
    return with_columns(encoded, n_tokens=_N_TOKENS)


def decode_documents(encoded: DataFrame, ranks: VocabularyFile) -> DataFrame:
    """Decode the packed `ids` into `decoded`, raw bytes that may hold partial UTF-8 characters.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job. An existing `decoded`
    column is overwritten.
    """
    decoded = apply_row_udf(
        encoded.sparkSession, partial(_decode, ranks), "BINARY", "ids"
    )
    return encoded.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, ranks: VocabularyFile, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return the same result as `encode_documents` then `decode_documents`, using less memory.

    Chaining those functions needs two Python workers per task. This runs both steps in one worker.
    """
    short_docs, long_docs = chunking.divide(
        docs.select("doc_id", *aliased_columns(text=sanitize_text()))
    )
    round_trip = partial(_encode_and_decode, ranks, pre_tokeniser())
    return_type = "STRUCT<ids: BINARY, decoded: BINARY>"
    short_result = with_struct_fields(
        short_docs, apply_row_udf(docs.sparkSession, round_trip, return_type, "text")
    ).drop("text")
    result = short_result.unionByName(
        decode_documents(_encode_in_chunks(long_docs, ranks, chunking), ranks)
    )
    return result.select(
        "doc_id", "ids", *aliased_columns(n_tokens=_N_TOKENS), "decoded"
    )


@cache
def pre_tokeniser() -> PreTokeniser:
    """Build the pre-tokeniser using tiktoken's definitions of the character classes.

    Regex engines support different Unicode versions, so they disagree on newer characters.
    """
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}

    def match_code_points(pattern: str) -> np.ndarray:
        matcher = Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return np.array(
            [*map(ord, bytes(matcher.encode_ordinary(characters)).decode())]
        )

    def format_ranges(codes: np.ndarray) -> str:
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    def compile_pattern(max_code: int) -> re.Pattern:
        return re.compile(
            _SPLIT_TEMPLATE.format(
                *(format_ranges(codes[codes <= max_code]) for codes in char_classes)
            )
        )

    char_classes = [
        match_code_points(pattern) for pattern in (r"\p{L}+", r"\p{N}+", r"\s+")
    ]
    return PreTokeniser(compile_pattern(0xFFFF), compile_pattern(sys.maxunicode))


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Encode a pre-token as token ids, merging the lowest-ranked pair first, leftmost on ties.

    A heap of candidate merges keeps this fast for pre-tokens of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    candidates = []

    def push_candidate(start: int, middle: int) -> None:
        end = token_ends[middle]
        if (rank := ranks.get(piece[start:end])) is not None:
            heappush(candidates, (rank, start, middle, end))

    for start in range(size - 1):
        push_candidate(start, start + 1)
    while candidates:
        _, start, middle, end = heappop(candidates)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, None, start
            if start > 0:
                push_candidate(prev_starts[start], start)
            if end < size:
                push_candidate(start, end)
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


def _encode_in_chunks(
    texts: DataFrame, ranks: VocabularyFile, chunking: Chunking
) -> DataFrame:
    encode = partial(_encode_span, ranks)
    span_ids = apply_row_udf(
        texts.sparkSession, encode, "BINARY", "content", "first", "stop"
    )
    return (
        stitch_chunks(texts, partial(_scan_chunk, pre_tokeniser()), chunking)
        .withColumn("ids", span_ids)
        .groupBy("text_no", "doc_id")
        .agg(*aliased_columns(ids="listagg(ids) WITHIN GROUP (ORDER BY start)"))
        .drop("text_no")
    )


def _read_ranks(file: VocabularyFile) -> dict[bytes, int]:
    fields = file.content.split()
    return dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))


@lru_cache(maxsize=1)
def _get_piece_cache(file: VocabularyFile) -> PieceCache:
    ranks = _read_ranks(file)

    def encode(pieces: list[str]) -> list[bytes]:
        return [pack_ids(merge_bytes(ranks, piece.encode())) for piece in pieces]

    return PieceCache(encode, _CACHE_BYTES)


@lru_cache(maxsize=1)
def _tokens_by_id(file: VocabularyFile) -> pa.Array:
    tokens = {rank: token for token, rank in _read_ranks(file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _scan_chunk(split: PreTokeniser, chunk: str) -> ScanResult:
    pieces = split(chunk)
    # The chunk may end inside a contraction, so the last piece's start is not a reliable boundary.
    starts = accumulate(map(len, pieces), initial=0)
    boundaries = list(zip(starts, range(len(pieces) - 1)))
    content = _SEPARATOR.join(pieces).encode(errors="surrogateescape")
    return ScanResult(len(pieces), boundaries, content=content)


def _encode_text(ranks: VocabularyFile, split: PreTokeniser, text: str) -> bytes:
    return b"".join(_get_piece_cache(ranks).look_up(split(text)))


def _encode_and_decode(ranks: VocabularyFile, split: PreTokeniser, text: str) -> tuple:
    ids = _encode_text(ranks, split, text)
    return ids, _decode(ranks, ids)


def _encode_span(ranks: VocabularyFile, content: bytes, first: int, stop: int) -> bytes:
    pieces = content.decode(errors="surrogateescape").split(_SEPARATOR)
    return b"".join(_get_piece_cache(ranks).look_up(pieces[first:stop]))


def _decode(ranks: VocabularyFile, packed: bytes | None) -> bytes:
    vocabulary = _tokens_by_id(ranks)
    ids = np.frombuffer(packed or b"", "<u4")
    if (
        ids.max(initial=0) >= len(vocabulary)
        or (tokens := vocabulary.take(ids)).null_count
    ):
        raise DataError(f"a token id is not in {ranks.name}")
    _, _, data_buffer = tokens.buffers()
    return data_buffer[: tokens.total_values_length].to_pybytes()
