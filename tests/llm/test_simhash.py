import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_documents_df,
    compute_component_ids,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.llm import simhash
from tollbook.llm.queries import simhash_groups
from tollbook.llm.simhash import (
    SimHashSettings,
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tollbook.sources.tables import create_literal_table


def compute_reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return in_order(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            compute_component_ids(ids, edges),
        )
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = Random(5)
    originals = [generate_prose(rng, 400) for _ in range(4)]
    near_duplicates = [
        f"{text} {generate_prose(rng, size)}"
        for text in originals
        for size in range(12)
    ]
    rows = with_edge_case_rows(
        [*near_duplicates, originals[0].upper(), "a b c d", "two\twords"]
    )
    groups = rows_of(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    assert groups == compute_reference_groups(rows)
    assert len({group for *_, group in groups}) < len({value for _, value, _ in groups})


def test_groups_match_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert rows_of(simhash_groups(spark, sample)) == compute_reference_groups(rows)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_includes_shingles_across_block_boundaries(monkeypatch, size):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 4)
    for n_words in (0, 1, 2, 4, 5, 6, 200):
        text = generate_prose(Random(n_words), n_words).replace(" b", " " * 9 + "b")
        assert fingerprint(
            text.encode(), size
        ) % 2**64 == compute_reference_fingerprint(text, size)


def test_splitting_oversized_buckets_preserves_all_pairs(strained_spark):
    rng = Random(6)
    varying_bits = [0, 6, 12, 18, 24, 36, 42, 1, 7, 37, 63]
    unsigned_hashes = {
        sum(1 << bit for bit in rng.sample(varying_bits, k % 6)) for k in range(600)
    }
    nodes = sorted(value - 2**63 for value in unsigned_hashes)
    nodes_df = create_literal_table(
        strained_spark, {"node": "BIGINT"}, zip(nodes + nodes)
    )
    assert set(rows_of(find_close_pairs(nodes_df, SimHashSettings(bucket_size=4)))) == {
        (a, b) for a, b in combinations(nodes, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    }


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_prose(Random(7), 250_000)
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (3, long_text + " end"),
        (None, long_text),
        (3, "other text"),
    ]
    rows += [(None, "alone"), (None, "ALONE"), (9, None), (8, "")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df.selectExpr("doc_id", "lower(text)")) == in_order(
        [(3, long_text + " end"), (3, "other text"), (8, ""), (None, "alone")]
    )


def test_dedup_shuffles_text_once(strained_spark, capsys):
    drop_near_duplicates(
        create_documents_df(strained_spark, [(1, "a"), (2, "b")])
    ).explain("formatted")
    exchanges = capsys.readouterr().out.split(") Exchange\n")[1:]
    assert sum("row#" in exchange.splitlines()[0] for exchange in exchanges) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
