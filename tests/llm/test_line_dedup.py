from random import Random
from string import whitespace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.results import rows_of
from tests.support.tables import read_rows
from tollbook.llm.line_dedup import remove_repeated_lines
from tollbook.llm.queries import deduplicated_lines


def brute_force_line_dedup(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(whitespace)
        ]
        for indices in zip(
            *(non_blank_indices[shift:] for shift in range(window_size))
        ):
            window = tuple(lines[i].strip(whitespace) for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, text and deduped_text, len(removed_indices)))
    return results


@pytest.mark.parametrize(("session", "size"), [("spark", 3), ("strained_spark", 2)])
def test_line_dedup_matches_brute_force(request, session, size):
    rng = Random(12)
    lines = [*"abcdefgh", "", " ", "a\r", "\x0b\tb\x0c "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    long_text = "\n".join(f"line {number % 40_000}" for number in range(60_000))
    rows = list(
        enumerate(
            [*texts, *100 * ["x\ny\nz"], *EDGE_CASE_TEXTS, long_text, "same\n" * 9]
        )
    )
    rng.shuffle(rows)
    docs = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    )
    deduped_df = remove_repeated_lines(docs, size)
    assert deduped_df.columns == [*docs.columns, "removed_spans", "n_removed_lines"]
    assert rows_of(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows, size)


def test_merges_overlapping_windows_and_handles_null_and_duplicate_ids(spark):
    passage = "a\nb\nc\nd"
    text_with_repeats = f"x\n{passage}\ny\nb\n\nc\nd"
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, text_with_repeats),
        (2, "z"),
    ]
    assert rows_of(remove_repeated_lines(create_documents_df(spark, rows))) == [
        (1, passage, [], 0),
        (1, passage, [], 0),
        (2, "x\ny", [(1, 5), (6, 10)], 8),
        (2, "z", [], 0),
        (None, "", [(0, 4)], 4),
    ]


def test_keeps_one_copy_of_pattern_repeating_within_window(spark):
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, [(1, "a\nb\na\nb\na")])
    )
    assert rows_of(deduped_df, "text") == [("a\nb",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_line_dedup_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert rows_of(deduplicated_lines(spark, sample)) == brute_force_line_dedup(rows)
