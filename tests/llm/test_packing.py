from collections import defaultdict
from itertools import accumulate
from math import prod
from operator import le, sub
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.errors import DataError
from tollbook.llm.packing import (
    Limits,
    assemble_sequences,
    split_oversized_examples,
    pack_bins,
    pack_pieces,
    tokenize_examples,
)
from tollbook.llm.queries import (
    INSTRUCTION_LIMITS,
    packed_conversations,
    packed_documents,
    packing_plan,
)
from tollbook.llm.vocabularies import pack_ids
from tollbook.sources.tables import create_literal_table


def group_and_validate_sequences(pieces: list, limits: Limits) -> dict[int, list]:
    """Group pieces by sequence and assert they are contiguous and within token/segment limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert offsets == [piece.offset for piece in sequence]
        assert end <= limits.tokens and len(sequence) <= limits.segments
    return sequences


def assert_plan_covers(plan: list, rows: list[tuple], word_ids) -> None:
    expected = []
    for doc_id, text in rows:
        ids = [*word_ids(text), 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), crc32(pack_ids(piece)), len(ids))
            )
    assert in_order(piece[:5] for piece in plan) == in_order(expected)


def test_packs_entire_sample_with_little_padding(spark, sample, word_ids):
    plan = packed_documents(spark, sample).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert_plan_covers(plan, rows, word_ids)
    sequences = group_and_validate_sequences(plan, Limits())
    assert sum(piece.length for piece in plan) > 0.99 * 2048 * len(sequences)


def test_packs_edge_case_rows_and_long_texts_without_truncation(spark, word_ids):
    rows = with_edge_case_rows(
        ["a " * 2047, "a " * 2048, "b " * 4095, generate_prose(Random(16), 200_000)]
    )
    plan = packing_plan(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_plan_covers(plan, rows, word_ids)
    group_and_validate_sequences(plan, Limits())


def test_instruction_packing_respects_limits_and_is_independent_of_partitioning(
    spark, word_file, word_ids
):
    rng = Random(17)
    limits = Limits(tokens=32, segments=3, loss_tokens=12)
    # Synthetic prompts and answers; a third of the rows are duplicates of a single row.
    rows = [(n, "q " * rng.randrange(70), "a " * rng.randrange(30)) for n in range(200)]
    rows += 100 * [(None, None, "yes")]
    examples_df = create_literal_table(
        spark, {"doc_id": "BIGINT", "question": "STRING", "text": "STRING"}, rows
    )
    pieces_df = split_oversized_examples(
        tokenize_examples(examples_df, word_file, 1, prompt="question"), limits
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), limits, pool_size=100)
    sequences = group_and_validate_sequences(packed_df.collect(), limits)

    loss_token_counts = [
        sum(piece.loss_tokens for piece in sequence) for sequence in sequences.values()
    ]
    assert max(loss_token_counts) <= 12 and sum(loss_token_counts) == sum(
        len(word_ids(row[2])) + 1 for row in rows
    )
    reassembled_ids = defaultdict(bytes)
    for piece in sorted(sum(sequences.values(), []), key=lambda piece: piece.start):
        reassembled_ids[piece.doc_id] += piece.ids
    for doc_id, question, answer in rows[:200]:
        assert reassembled_ids[doc_id] == pack_ids(
            [*word_ids(question), *word_ids(answer), 1]
        )

    assert dict(
        rows_of(assemble_sequences(packed_df, limits, pad_id=7), "sequence_id", "ids")
    ) == {
        sequence_id: (b"".join(piece.ids for piece in sequence) + pack_ids(32 * [7]))[
            : 4 * 32
        ]
        for sequence_id, sequence in sequences.items()
    }
    repacked_df = pack_pieces(pieces_df.repartition(3), limits, pool_size=100)
    columns = ["doc_id", "start", "sequence_id", "offset"]
    assert rows_of(repacked_df, *columns) == rows_of(packed_df, *columns)


def test_pack_bins_selects_best_item_for_remaining_capacity():
    # After the first item, mostly loss capacity remains, so the shorter, loss-heavy item is chosen.
    demands = np.array([[7.0, 3, 2], [3, 0, 6]])
    assert pack_bins(demands, np.array([10.0, 10])) == [[0, 2], [1]]
    with pytest.raises(DataError):
        pack_bins(demands, np.array([10.0, 5]))


def test_pack_bins_matches_reference_heuristic():
    rng, capacity = Random(25), [100.0, 5.0, 60.0]
    items = [
        (size := rng.uniform(1, 70), 1, rng.uniform(0, size * 0.8)) for _ in range(150)
    ]
    weights = [
        sum(item[dim] for item in items) / limit**3
        for dim, limit in enumerate(capacity)
    ]
    unassigned, bins = dict(enumerate(items)), []
    while unassigned:
        remaining_capacity = list(capacity)
        bins.append([])
        while candidates := [
            i
            for i, item in unassigned.items()
            if all(map(le, item, remaining_capacity))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    map(prod, zip(weights, unassigned[i], remaining_capacity))
                ),
            )
            remaining_capacity = list(
                map(sub, remaining_capacity, unassigned.pop(best))
            )
            bins[-1].append(best)
    assert pack_bins(np.array(items).T, np.array(capacity)) == bins


@pytest.mark.parametrize(("length", "loss", "held"), [(10, 1, 3), (1, 1, 4), (6, 6, 2)])
def test_enforces_token_segment_and_loss_token_limits(spark, length, loss, held):
    piece_exprs = [
        "id AS doc_id",
        "0L AS start",
        f"{length}L AS length",
        f"{loss}L AS loss_tokens",
    ]
    limits = Limits(tokens=32, segments=4, loss_tokens=12)
    packed_df = pack_pieces(spark.range(24).selectExpr(*piece_exprs), limits)
    assert set(
        map(len, group_and_validate_sequences(packed_df.collect(), limits).values())
    ) == {held}


def test_packs_each_answer_after_its_question_on_sample(spark, sample, word_ids):
    turns = {
        (row["conv_id"], row["turn"] + 1): row
        for row in read_rows(sample, "conversations")
    }
    expected = {}
    for (conv_id, depth), row in turns.items():
        if row["role"] == "assistant":
            question = word_ids(turns[conv_id, depth - 1]["text"])
            answer = [*word_ids(row["text"]), 1]
            expected[conv_id, depth] = pack_ids(question + answer), len(answer)
    actual = {}
    for _, _, ids, segments in packed_conversations(spark, sample).collect():
        assert len(ids) == 4 * INSTRUCTION_LIMITS.tokens
        assert (
            sum(segment.loss_tokens for segment in segments)
            <= INSTRUCTION_LIMITS.loss_tokens
        )
        actual |= {
            key: (ids[4 * offset : 4 * (offset + length)], loss_tokens)
            for offset, length, loss_tokens, key, _ in segments
        }
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert packing_plan(create_documents_df(spark, [])).collect() == []
