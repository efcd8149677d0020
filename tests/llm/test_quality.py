import re
from collections import Counter
from random import Random

from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.llm.quality import (
    RULES,
    apply_policy,
    mask_of,
    quality_ledger,
    rule_ablation,
)
from tollbook.llm.queries import document_quality
from tollbook.sources.tables import create_literal_table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(9)
    parts = ["a ", "a ", "b ", "a\n", "#\r\n", "\n", "\x0b", "😀\x0c"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(0, 600, 3)]
    long_text = generate_prose(rng, 150_000)
    rows = with_edge_case_rows(
        [
            *texts,
            *("a " * size for size in range(7, 11)),
            f"{long_text} {long_text[:999]}",
        ]
    )
    quality_df = apply_policy(
        quality_ledger(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert rows_of(quality_df, "doc_id", *BASE_COLUMNS) == in_order(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # Synthetic text whose first and last 8-grams have the same hash.
    text = "one two three four five six seven eight and then we saw"
    text += " w192 w11937 w9647 w84637 w126488 w78784 w101765 w108776"
    quality_df = apply_policy(quality_ledger(create_documents_df(spark, [(1, text)])))
    assert rows_of(quality_df, "n_words", "n_repeat_words", "base_failed") == [
        (20, 0, False)
    ]


def test_sample_quality_matches_reference_metrics_and_labels(spark, sample):
    quality_by_id = {
        row.doc_id: row for row in document_quality(spark, sample).collect()
    }
    for row in read_rows(sample, "documents"):
        assert quality_by_id[row["doc_id"]][1:7] == compute_reference_metrics(
            row["text"]
        )
    labels = [
        row
        for row in read_rows(sample, "labels")
        if not quality_by_id[row["doc_id"]].base_failed
    ]
    assert sum(
        quality_by_id[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.99 * len(labels)


def test_each_rule_sets_its_own_bit_and_policies_select_rules(spark):
    words = generate_prose(Random(10), 60).split()
    text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words[:20] * 2),
        "symbol_heavy": "# ".join(words),
        "repeated_lines": " ".join(words) + "\nagain" * 4,
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": "1234567 ".join(words),
        "odd_word_length": " ".join(word * 9 for word in words),
        "mostly_bullets": "".join(f"• {word}\n" for word in dict.fromkeys(words)),
        "trailing_ellipses": "...\n".join(words),
        "too_long": generate_prose(Random(11), 100_001),
    }
    rows = [
        *enumerate(text_by_rule[rule] for rule in RULES),
        (99, " ".join(words[:20])),
    ]
    metrics_df = quality_ledger(create_documents_df(spark, rows))
    failure_masks = [mask for _, mask in rows_of(metrics_df, "doc_id", "failed_rules")]
    assert failure_masks == [*map(mask_of, RULES), 0]
    for policy, expected_count in {
        "base-v1": 9,
        "standard-v1": 4,
        "strict-v1": 1,
    }.items():
        assert apply_policy(metrics_df, policy).where("kept").count() == expected_count


def test_ablation_counts_marginal_effect_of_each_rule(spark):
    short_mask, symbol_mask, long_mask = map(
        mask_of, ["too_short", "symbol_heavy", "too_long"]
    )
    rows = [(0, 50), (short_mask, 3), (short_mask, 4), (long_mask, 900)]
    rows += [(short_mask | symbol_mask, 5), (long_mask | symbol_mask, 800)]
    metrics_df = create_literal_table(
        spark, {"failed_rules": "BIGINT", "n_words": "BIGINT"}, rows
    )
    assert rows_of(
        rule_ablation(metrics_df).where("failing_documents > 0").drop("bit")
    ) == [
        ("symbol_heavy", True, 2, 1, 800, short_mask | long_mask),
        ("too_long", False, 2, 1, 900, symbol_mask),
        ("too_short", True, 3, 2, 7, symbol_mask),
    ]


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, sample, capsys
):
    document_quality(spark, sample).where("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("array_remove") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rule_ablation(quality_ledger(create_documents_df(spark, []))).collect() == []
