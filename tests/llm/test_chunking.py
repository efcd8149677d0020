import re
from collections import defaultdict
from itertools import pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df
from tollbook.llm.chunking import Chunking, ScanResult, TextSpan, stitch_chunks


def chunk_and_stitch_words(
    spark, texts: list[str], chunking: Chunking
) -> tuple[list[list[str]], int]:
    """Return each text's words, reassembled from its chunks, and the total characters scanned."""
    chars_scanned = spark.sparkContext.accumulator(0)

    def scan_words(chunk: str) -> ScanResult:
        chars_scanned.add(len(chunk))
        word_starts = [word.start() for word in re.finditer(r"\S+", chunk)]
        boundaries = [
            (offset, word_index)
            for word_index, offset in enumerate(word_starts)
            if offset
        ]
        return ScanResult(len(word_starts), boundaries, content=chunk.encode())

    docs = create_documents_df(spark, list(enumerate(texts)))
    words_by_doc = defaultdict(list)
    for row in stitch_chunks(docs, scan_words, chunking).orderBy("start").collect():
        words_by_doc[row.doc_id] += row.content.decode().split()[row.first : row.stop]
    return [words_by_doc[doc_id] for doc_id in range(len(texts))], chars_scanned.value


@settings(deadline=None, database=None)
@given(st.integers(0, 50), st.integers(0, 200), st.integers(1, 20), st.integers(0, 20))
def test_chunks_cover_span_with_consistent_overlaps(start, length, overlap, extra_size):
    span = TextSpan(start, start + 3, start + length - 2, start + length)
    chunks = list(Chunking(overlap + extra_size, overlap).cut(span))
    assert (*chunks[0][:2], *chunks[-1][2:]) == span
    for left, right in pairwise(chunks):
        assert (left.tail_start, left.end) == (right.start, right.head_end)
        assert left.end - right.start == overlap


def test_rescans_only_chunks_at_misaligned_boundaries(spark):
    text = ("ab " * 5000 + "x" * 400 + " ") * 2 + "ab " * 5000
    [words], chars_scanned = chunk_and_stitch_words(spark, [text], Chunking(200, 10))
    assert words == text.split()
    assert 1.05 * len(text) < chars_scanned < 1.15 * len(text)


def test_stitching_preserves_words_of_any_length(strained_spark):
    rng = Random(5)
    word_lengths = (
        rng.choices([1, 3, 9, 40, 300], [40, 40, 8, 3, 1], k=150) for _ in range(60)
    )
    texts = [
        " ".join(f"{n}".ljust(size, "x") for n, size in enumerate(sizes))
        for sizes in word_lengths
    ]
    texts += ["x" * 900, " " * 900, "x" * 90 + " a b c" * 20, "a b c " * 20 + "x" * 90]
    words, _ = chunk_and_stitch_words(strained_spark, texts, Chunking(16, 8))
    assert words == [text.split() for text in texts]
