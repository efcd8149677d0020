from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_conversations_df,
    with_conflicting_columns,
)
from tests.support.results import in_order, rows_of
from tollbook.llm.prefix_trie import build_trie, with_end_digests

COLUMNS = [
    *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
    *("n_nodes", "n_leaves", "saved_tokens", "ends_sha256"),
]


def brute_force_trie(rows: list[tuple], turnless: tuple[int, ...] = ()) -> list[tuple]:
    turns_by_id = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            ids_by_prefix[paths[conv_id][:depth]].append(conv_id)

    parents = [node[:-1] for node in ids_by_prefix if node]
    node_rows = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
        )
        node_rows.append(
            (
                *(
                    conv_ids[0],
                    len(node),
                    ids_by_prefix[node[:-1]][0] if node else None,
                    len(conv_ids),
                ),
                *(
                    parents.count(node),
                    len(subtree),
                    len(set(subtree) - set(parents)),
                    saved_tokens,
                ),
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return in_order(node_rows)


def generate_branching_conversations(
    seed: int, count: int, max_turns: int
) -> list[tuple]:
    """Generate shuffled synthetic chat turns. Each conversation branches off an earlier one."""
    rng, conversations = Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        suffix = rng.choices(["a", "bé", ""], k=rng.randint(0, max_turns - len(prefix)))
        conversations.append(prefix + suffix)
    rows = [
        (index * 37 % 1009 - 500, turn, ("user", "assistant")[turn % 2], text)
        for index, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(("longest", "height"), [(3, 4), (9, 3), (16, 4), (21, 2)])
def test_trie_matches_brute_force_across_band_heights(spark, longest, height):
    rows = generate_branching_conversations(longest, 60, longest)
    trie = build_trie(create_conversations_df(spark, rows), band_height=height)
    assert rows_of(with_end_digests(trie), *COLUMNS) == brute_force_trie(rows)


def test_handles_long_conversations_and_skewed_prefixes(scattered_spark):
    # Synthetic chat turns.
    rows = [
        (conv_id, turn, "user", str(turn % 7))
        for conv_id in (1, 2)
        for turn in range(150 + conv_id)
    ]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(10, 1500)]
    trie = build_trie(create_conversations_df(scattered_spark, rows), band_height=6)
    assert rows_of(with_end_digests(trie), *COLUMNS) == brute_force_trie(rows)


def test_handles_edge_case_rows(spark):
    # Synthetic chat turns.
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate([*EDGE_CASE_TEXTS, *2 * ["x" * 300_000]])
    ]
    rows += [(20, None, "user", "b"), (20, -5, "user", "a"), (21, 1, "user", "b")]
    rows += [
        (22, 3, "user", "b"),
        (22, 3, "user", "a"),
        (22, 3, "user", "a"),
        (22, 3, "tool", "z"),
    ]
    rows += [
        (23, 0, None, None),
        (24, 0, "", ""),
        (25, 0, "us", "era"),
        (26, 0, "user", "a"),
    ]
    rows += [(None, 0, "user", "lost")]
    conv_ids_df = spark.sql(
        "SELECT * FROM VALUES (-1L), (-1L), (26L), (NULL) AS listed(conv_id)"
    )
    trie = build_trie(
        with_conflicting_columns(create_conversations_df(spark, rows)), conv_ids_df
    )
    assert rows_of(with_end_digests(trie), *COLUMNS) == brute_force_trie(
        rows, turnless=(-1,)
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    turns_df = create_conversations_df(spark, [])
    assert rows_of(with_end_digests(build_trie(turns_df))) == []
    trie = build_trie(turns_df, spark.range(2).toDF("conv_id"))
    assert rows_of(with_end_digests(trie), *COLUMNS) == brute_force_trie(
        [], turnless=(0, 1)
    )


def test_node_key_depends_only_on_its_prefix(spark):
    # Synthetic chat turns.
    turn_dfs = (
        create_conversations_df(spark, [(n, turn, "user", "hi") for turn in range(n)])
        for n in (4, 17)
    )
    short_nodes, long_nodes = (
        rows_of(build_trie(df).nodes, "depth", "node") for df in turn_dfs
    )
    assert short_nodes == long_nodes[:5] and len({key for _, key in long_nodes}) == 18


@pytest.mark.parametrize(
    ("session", "ties", "passes"),
    [("spark", 0, 1), ("spark", 40, 2), ("strained_spark", 40, 3)],
)
def test_rescans_turns_only_to_break_ties(request, session, ties, passes):
    # Synthetic chat turns.
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id in range(3)
        for turn in range(conv_id + 1)
    ]
    rows += [(1, 0, "user", str(i % 30)) for i in range(ties)]
    spark = request.getfixturevalue(session)
    turns_df = create_conversations_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trie = build_trie(turns_df.mapInArrow(count_rows, turns_df.schema), band_height=64)
    assert rows_of(with_end_digests(trie), *COLUMNS) == brute_force_trie(rows)
    assert rows_read.value == passes * len(rows)
