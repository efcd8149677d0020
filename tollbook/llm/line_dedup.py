"""Corpus-wide passage deduplication using sliding windows of consecutive lines.

Only hashes and positions are shuffled to find duplicates. A window's first occurrence comes from a
partial aggregate, so even a passage shared by a third of the corpus does not skew a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import with_columns, aliased_columns
from tollbook.llm.frames import DOCUMENT_KEY, salted_join, let, unpack_row
from tollbook.sources.scratch import materialize

# Two 64-bit hashes, so that a trillion windows still do not collide.
_WINDOW_KEY = ["hash_1", "hash_2"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from each `text` the lines covered by a duplicate of an earlier window.

    Lines are split on line feeds and compared with surrounding ASCII whitespace trimmed. Windows
    skip blank lines, which are removed only if they lie inside a duplicate window. Occurrences are
    ordered by `doc_id` (nulls last), then text hash, then position. Rows with the same id and text
    count as one document and get the same result. Null texts and those with too few lines are
    unchanged, and no row is dropped.

    Adds `removed_spans`, the merged ranges of removed lines (zero-based, `stop` exclusive), and
    their total `n_removed_lines`, replacing any columns with those names. Texts of any length are
    searched in full, and empty input gives an empty result. A duplicate window is removed entirely
    even if it overlaps the first occurrence, so the lines `a b a b a` are reduced to `a b`.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    # Avoid a broadcast join: file size is a poor estimate of the spans' size in memory.
    spans = materialize(_find_duplicate_spans(docs, window_lines), "spans").hint(
        "merge"
    )
    keyed = docs.select(F.struct("*").alias("row"), *aliased_columns(key=DOCUMENT_KEY))
    cleaned = with_columns(
        keyed.join(spans, "key", "left"),
        text=f"IF(spans IS NULL, row.text, {_remove_spans('row.text')})",
        removed_spans="coalesce(spans, array())",
        n_removed_lines="coalesce(aggregate(spans, 0L, (n, s) -> n + s.stop - s.start), 0)",
    )
    return unpack_row(cleaned, "text", "removed_spans", "n_removed_lines")


def _find_duplicate_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the `key` of each document with a duplicate window and the line `spans` to remove."""
    # Compute the key in a separate projection, or the full text would be rehashed for every window.
    keyed = docs.select("text", *aliased_columns(key=DOCUMENT_KEY))
    windows = keyed.selectExpr("key", f"inline({_line_windows(window_lines)})")
    windows = with_columns(materialize(windows, "windows"), place="struct(key, start)")
    position_bounds = windows.groupBy(*_WINDOW_KEY).agg(
        *aliased_columns(earliest="min(place)", latest="max(place)")
    )
    repeated = position_bounds.filter("earliest != latest").drop("latest")
    duplicates = salted_join(windows, repeated, _WINDOW_KEY, "place").filter(
        "place != earliest"
    )
    spans_by_doc = duplicates.groupBy("key").agg(
        *aliased_columns(hits="sort_array(collect_set(struct(start, stop)))")
    )
    span_starts = (
        "filter(hits, (hit, i) -> coalesce(get(hits, i - 1).stop < hit.start, true))"
    )
    span_ends = (
        "filter(hits, (hit, i) -> coalesce(hit.stop < get(hits, i + 1).start, true))"
    )
    merged_spans = f"zip_with({span_starts}, {span_ends}, (a, b) -> (a.start AS start, b.stop AS stop))"
    return spans_by_doc.select(
        "key", *aliased_columns(spans=let(merged_spans, hits="hits"))
    )


def _line_windows(window_lines: int) -> str:
    """Return SQL for the array of a text's windows, each with its hashes and line range."""
    trimmed = r"btrim(line, ' \t\r\u000B\u000C')"
    numbered_lines = (
        rf"transform(split(text, '\n'), (line, i) -> (i AS no, {trimmed} AS line))"
    )
    content = ", ".join(f"lines[i + {offset}].line" for offset in range(window_lines))
    window = f"""named_struct(
        'hash_1', xxhash64(1, {content}), 'hash_2', xxhash64(2, {content}),
        'start', lines[i].no, 'stop', lines[i + {window_lines - 1}].no + 1
    )"""
    windows = f"transform(sequence(0, size(lines) - {window_lines}), i -> {window})"
    return let(
        f"IF(size(lines) >= {window_lines}, {windows}, NULL)",
        lines=f"filter({numbered_lines}, numbered -> numbered.line != '')",
    )


def _remove_spans(text_expr: str) -> str:
    retained_bounds = (
        "concat(array(0), spans.stop), concat(spans.start, array(size(lines)))"
    )
    retained_lines = f"zip_with({retained_bounds}, (start, stop) -> slice(lines, start + 1, stop - start))"
    return let(
        rf"array_join(flatten({retained_lines}), '\n')",
        lines=rf"split({text_expr}, '\n')",
    )
