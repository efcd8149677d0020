"""Split long texts into overlapping chunks and align their scan results for stitching.

A scan that starts mid-text may be wrong at its start, and a truncated scan may be wrong at its
end. In between, it matches a scan of the full text. Scans of adjacent chunks are therefore
stitched at a boundary that both report within their overlap.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook import settings
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.llm.frames import with_struct_fields
from tollbook.llm.workers import BLOCK_BYTES, apply_row_udf
from tollbook.sources.scratch import materialize

_WIDENING_FACTOR = 8
_CHUNK_KEY = ["text_no", "start", "attempt"]
_CHUNKS_SCHEMA = (
    "ARRAY<STRUCT<start: INT, head_end: INT, tail_start: INT, end: INT, chunk: STRING>>"
)
_SCAN_SCHEMA = "STRUCT<n_units: INT, head: MAP<STRING, INT>, tail: MAP<STRING, INT>, content: BINARY>"
_WHOLE_TEXT_SPAN = (
    "(0 AS start, 0 AS head_end, length(text) AS tail_start, length(text) AS `end`)"
)
_HAS_BOTH_BOUNDARIES = "(first IS NOT NULL AND stop IS NOT NULL)"


class TextSpan(NamedTuple):
    """A character range from `start` (inclusive) to `end` (exclusive).

    The previous span ends at `head_end`, and the next span starts at `tail_start`.
    """

    start: int
    head_end: int
    tail_start: int
    end: int


@dataclass(frozen=True)
class Chunking:
    """Chunk settings: a chunk starts every `size` characters and overlaps the next by `overlap`."""

    size: int = 32_768
    overlap: int = 256

    def __post_init__(self):
        if not 0 < self.overlap <= self.size:
            raise ValueError(
                "the overlap must be positive and no larger than the chunk size"
            )

    def cut(self, span: TextSpan) -> Iterator[TextSpan]:
        """Split a span into one or more chunks, preserving its overlaps with adjacent spans."""
        starts = range(
            span.start, max(span.end - self.overlap, span.start + 1), self.size
        )
        for start in starts:
            yield TextSpan(
                start,
                span.head_end if start == starts[0] else start + self.overlap,
                span.tail_start if start == starts[-1] else start + self.size,
                min(start + self.size + self.overlap, span.end),
            )

    def widened(self) -> "Chunking":
        """Return settings with a larger overlap, for retrying chunks that failed to align."""
        overlap = self.overlap * _WIDENING_FACTOR
        return Chunking(max(self.size, 2 * overlap), overlap)

    def divide(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose `text` fits in one chunk (no shuffle needed) and the rest."""
        is_long = F.length("text") > self.size + self.overlap
        return texts.filter(~is_long), texts.filter(is_long)


class ScanResult(NamedTuple):
    """A chunk scanned into units, such as tokens, with the boundaries where it can be split.

    Each boundary is a (character offset, preceding unit count) pair. `evidence` maps a boundary's
    index to extra context that must match in the adjacent chunk. `content` is passed through.
    """

    n_units: int
    boundaries: Sequence[tuple[int, int]]
    evidence: Callable[[int], object] = lambda index: ""
    content: bytes = b""


def stitch_chunks(
    texts: DataFrame, scan: Callable[[str], ScanResult], chunking: Chunking
) -> DataFrame:
    """Scan each text's chunks in parallel and return the range of units each chunk contributes.

    Replaces `text` with `text_no` (unique per input row), the chunk's `start`, the scan's
    `content`, and the unit range [`first`, `stop`). Chunks with no common boundary in their overlap
    are merged and re-split with larger overlaps until they align or form a single chunk.
    Scan results for the other chunks of the same text are reused.
    """
    texts = with_columns(
        texts,
        text_no="monotonically_increasing_id()",
        to_cut=f"array({_WHOLE_TEXT_SPAN})",
    )
    pending = texts = materialize(texts, "long-texts")
    scans, reusable_scans, aligned_spans = [], [], []
    while True:
        scanned = with_columns(
            _scan_chunks(pending, scan, chunking), attempt=str(len(scans))
        )
        scans.append(materialize(scanned, "chunks"))
        spans = materialize(
            _align_chunks(union_all([scans[-1], *reusable_scans])), "spans"
        )
        aligned_spans.append(
            spans.filter("aligned").select(*_CHUNK_KEY, "first", "stop")
        )
        unaligned = spans.filter("NOT aligned")
        if unaligned.isEmpty():
            contents = union_all(scans).drop(
                *TextSpan._fields[1:], "n_units", "head", "tail"
            )
            return contents.join(union_all(aligned_spans), _CHUNK_KEY).drop("attempt")
        reusable_scans = [
            union_all(scans).join(
                unaligned.filter(_HAS_BOTH_BOUNDARIES), _CHUNK_KEY, "left_semi"
            )
        ]
        pending = texts.drop("to_cut").join(
            _merge_unaligned_chunks(unaligned), "text_no"
        )
        chunking = chunking.widened()


def _scan_chunks(
    texts: DataFrame, scan: Callable[[str], ScanResult], chunking: Chunking
) -> DataFrame:
    spark = texts.sparkSession
    chunks_col = apply_row_udf(
        spark, partial(_split_into_chunks, chunking), _CHUNKS_SCHEMA, "text", "to_cut"
    )
    chunks = texts.select("*", F.inline(chunks_col)).drop("text", "to_cut")
    overlap_offsets = "head_end - start", "tail_start - start"
    scan_col = apply_row_udf(
        spark,
        partial(_scan_with_anchors, scan),
        _SCAN_SCHEMA,
        "chunk",
        *overlap_offsets,
    )
    # Repartition explicitly: scanning costs far more per byte than Spark assumes when it
    # coalesces partitions by size.
    spans = texts.selectExpr("inline(to_cut)")
    [(total_chars,)] = spans.selectExpr("coalesce(sum(`end` - start), 0)").collect()
    num_partitions = min(
        total_chars // BLOCK_BYTES + 1, settings.get_shuffle_partitions(spark)
    )
    return with_struct_fields(
        chunks.repartition(num_partitions, "text_no", "start"), scan_col
    ).drop("chunk")


def _split_into_chunks(
    chunking: Chunking, text: str, stretches: list[dict]
) -> list[tuple]:
    chunks = (chunk for span in stretches for chunk in chunking.cut(TextSpan(**span)))
    return [(*chunk, text[chunk.start : chunk.end]) for chunk in chunks]


def _scan_with_anchors(
    scan: Callable[[str], ScanResult], chunk: str, head_end: int, tail_start: int
) -> tuple:
    """Scan a chunk and key the boundaries in both overlaps so adjacent chunks can match them."""
    result = scan(chunk)
    head, tail = {}, {}
    for index, (offset, unit_count) in enumerate(result.boundaries):
        if offset >= tail_start:
            tail[f"{offset - tail_start} {result.evidence(index)}"] = unit_count
        elif offset < head_end:
            head[f"{offset} {result.evidence(index)}"] = unit_count
    return result.n_units, head, tail, result.content


def _align_chunks(scanned: DataFrame) -> DataFrame:
    """Find each chunk's unit range between the boundaries it shares with adjacent chunks.

    Each window partition holds only the anchors of one text, not its content. Adjacent chunks with
    no common boundary share a `run`; a text is `aligned` if it has no such chunks.
    """
    window = "OVER (PARTITION BY text_no ORDER BY start)"
    with_next_head = with_columns(
        scanned.drop("content"), next_head=f"lead(head) {window}"
    )
    with_boundary = with_columns(
        with_next_head,
        seam="get(array_intersect(map_keys(tail), map_keys(next_head)), 0)",
    )
    spans = with_columns(
        with_boundary,
        first=f"IF(start = 0, 0, try_element_at(head, lag(seam) {window}))",
        stop="IF(next_head IS NULL, n_units, try_element_at(tail, seam))",
    )
    alignment_cols = aliased_columns(
        run=f"count(first) {window}",
        aligned="bool_and(stop IS NOT NULL) OVER (PARTITION BY text_no)",
    )
    return spans.select(
        *_CHUNK_KEY, *TextSpan._fields[1:], "first", "stop", *alignment_cols
    )


def _merge_unaligned_chunks(spans: DataFrame) -> DataFrame:
    """Merge each run of unaligned chunks into a single span and collect the spans per text."""
    merged_span = """(min(start) AS start, min_by(head_end, start) AS head_end,
                  max_by(tail_start, start) AS tail_start, max(`end`) AS `end`)"""
    runs = spans.filter(f"NOT {_HAS_BOTH_BOUNDARIES}").groupBy("text_no", "run")
    spans_by_text = runs.agg(*aliased_columns(stretch=merged_span)).groupBy("text_no")
    return spans_by_text.agg(*aliased_columns(to_cut="collect_list(stretch)"))
