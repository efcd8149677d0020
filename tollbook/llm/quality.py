"""Compute a ledger of document quality metrics and failed rules in pure Spark SQL.

Texts are scanned once, without a shuffle. Each rule maps to one bit of `failed_rules`. A policy is
a bitmask of rules, so a stored ledger can be re-evaluated, and each rule's impact measured, without
rereading any text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.columns import array, with_columns, aliased_columns, quoted
from tollbook.llm.frames import let, sanitize_text, with_struct_fields

_WINDOW_WORDS = 8

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_bullets": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_ellipses": "10 * n_ellipsis_lines > 3 * n_lines",
    "too_long": "n_words > 100000",
}


def mask_of(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


BASE_RULES_MASK = mask_of("too_short", "repeated_passages")
_JUNK_RULES_MASK = mask_of(
    "symbol_heavy",
    "repeated_lines",
    "mostly_capitals",
    "few_letters",
    "odd_word_length",
)
_NON_PROSE_RULES_MASK = mask_of("mostly_bullets", "trailing_ellipses", "too_long")

# The rules that each policy enforces. Published versions are immutable; add a new one instead.
POLICIES = {
    "base-v1": BASE_RULES_MASK,
    "standard-v1": BASE_RULES_MASK | _JUNK_RULES_MASK,
    "strict-v1": BASE_RULES_MASK | _JUNK_RULES_MASK | _NON_PROSE_RULES_MASK,
}
STANDARD_POLICY = "standard-v1"


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Add quality metrics and a `failed_rules` bitmask to each document.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier one; `n_repeat_words` counts words covered by repeated 8-grams. Texts
    are never truncated; a null or empty text has all-zero metrics and fails `too_short`. Rows are
    evaluated independently, so ids and duplicates do not matter, and empty input gives an empty
    ledger. Existing columns with the same names as the added ones are overwritten.
    """
    with_metrics = with_struct_fields(docs, F.expr(_quality_metrics()))
    bit_exprs = (
        f"IF({condition}, {mask_of(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    return with_columns(with_metrics, failed_rules=" | ".join(bit_exprs))


def apply_policy(ledger: DataFrame, policy: str = STANDARD_POLICY) -> DataFrame:
    """Add the `base_failed` and `kept` flags, and the name of the applied `policy`."""
    return with_columns(
        ledger,
        base_failed=f"(failed_rules & {BASE_RULES_MASK}) != 0",
        kept=f"(failed_rules & {POLICIES[policy]}) = 0",
        policy=quoted(policy),
    )


def rule_ablation(ledger: DataFrame, policy: str = STANDARD_POLICY) -> DataFrame:
    """Count each rule's failing documents, and the documents and words that only it would reject.

    The latter would be kept if an enforced rule were disabled, or filtered out if an unenforced
    rule were enabled. The ledger is first aggregated to one row per combination of failures.
    """
    failure_counts = ledger.groupBy("failed_rules").agg(
        *aliased_columns(docs="count(*)", words="sum(n_words)")
    )
    rules_expr = array(
        f"({quoted(rule)} AS rule, {mask_of(rule)}L AS bit)" for rule in RULES
    )
    policy_mask = POLICIES[policy]
    is_only_failure = f"(failed_rules & ({policy_mask} | bit)) = bit"
    aggregates = aliased_columns(
        failing_documents="sum(IF((failed_rules & bit) != 0, docs, 0))",
        decided_documents=f"sum(IF({is_only_failure}, docs, 0))",
        decided_words=f"sum(IF({is_only_failure}, words, 0))",
        also_failed="bit_or(IF((failed_rules & bit) != 0, failed_rules ^ bit, 0))",
    )
    return (
        failure_counts.selectExpr("*", f"inline({rules_expr})")
        .groupBy(
            "rule", "bit", *aliased_columns(enforced=f"(bit & {policy_mask}) != 0")
        )
        .agg(*aggregates)
        .orderBy("bit")
    )


def _quality_metrics() -> str:
    """Build a SQL struct of all metrics. In Java regexes, `\\s` is exactly ASCII whitespace."""
    metrics = {
        "n_words": "size(words)",
        "word_chars": "chars",
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) > {_WINDOW_WORDS}, {_count_repeated_words()}, 0)",
        "n_lines": "size(lines)",
        "n_letters": "chars - " + _count_characters(r"[^\p{L}\s\p{M}]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": "size(filter(lines, line -> line LIKE '%...' OR line LIKE '%…'))",
    }
    fields = ", ".join(
        f"{quoted(name)}, bigint({expr})" for name, expr in metrics.items()
    )
    return let(
        f"named_struct({fields})",
        body=sanitize_text(),
        words=_words(),
        lines=r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
        chars="aggregate(words, 0, (total, word) -> total + length(word))",
    )


def _words() -> str:
    """Build a SQL expression that splits `body` into words.

    Splitting on a single literal character is twice as fast as matching each word with a regex.
    """
    normalized_expr = "body"
    for char_code in b"\t\n\v\f\r":
        normalized_expr = f"replace({normalized_expr}, char({char_code}), ' ')"
    return f"array_remove(split({normalized_expr}, ' '), '')"


def _count_characters(character_class: str) -> str:
    return f"(length(body) - length(regexp_replace(body, {quoted(character_class + '+')}, '')))"


def _count_repeated_words() -> str:
    """Build a SQL expression that counts the words covered by duplicate n-grams.

    Hashes filter out most n-grams, and the rest are compared by text. Each duplicate counts only
    its words before the next duplicate starts, so overlaps are not counted twice.
    """
    ngram_words = ", ".join(f"words[at + {offset}]" for offset in range(_WINDOW_WORDS))
    span_lengths = f"transform(starts, (start, i) -> least({_WINDOW_WORDS}, get(starts, i + 1) - start))"
    coverage_expr = let(
        f"aggregate({span_lengths}, 0, (total, more) -> total + more)",
        suspects=_find_duplicate_positions(
            "transform(windows, (hash, at) -> (hash AS value, at AS at))"
        ),
        twins=_find_duplicate_positions(
            f"transform(suspects, at -> (concat_ws(' ', {ngram_words}) AS value, at AS at))"
        ),
        starts="sort_array(twins)",
    )
    all_distinct = "size(array_distinct(windows)) = size(windows)"
    return let(f"IF({all_distinct}, 0, {coverage_expr})", windows=_window_hashes())


def _find_duplicate_positions(entries_expr: str) -> str:
    """Build a SQL expression for the positions (`at`) of entries with a duplicate `value`.

    Sorting makes duplicates adjacent.
    """
    is_duplicate = "(seen, i) -> seen.value IN (get(sorted, i - 1).value, get(sorted, i + 1).value)"
    return let(
        f"filter(sorted, {is_duplicate}).at", sorted=f"sort_array({entries_expr})"
    )


def _window_hashes() -> str:
    """Build a SQL expression for each 8-gram's polynomial hash, from 1-, 2- and 4-gram hashes."""
    hashes = "transform(words, word -> xxhash64(word))"
    for ngram_size in (1, 2, 4):
        next_hashes = f"slice(runs, {ngram_size + 1}, size(runs))"
        hashes = let(
            f"zip_with(runs, {next_hashes}, (a, b) -> a ^ shiftleft(b, {ngram_size}))",
            runs=hashes,
        )
    return f"slice({hashes}, 1, size(words) - {_WINDOW_WORDS - 1})"
