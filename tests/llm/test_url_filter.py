import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise
from math import inf, log
from random import Random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.errors import DataError
from tollbook.functions.columns import with_columns
from tollbook.llm.queries import URL_RULES, url_verdicts
from tollbook.llm.url_filter import (
    SEED_WORDS,
    count_words,
    cross_validate,
    fit_url_model,
    classify_urls,
    label_by_page_text,
    likeliest_words,
    segment_urls,
    with_host_labels,
)
from tollbook.sources.tables import create_literal_table


def create_pages_df(spark, rows):
    return create_literal_table(
        spark, {"page_id": "BIGINT", "url": "STRING", "html": "STRING"}, rows
    )


def fit_and_classify_urls(pages_df, rules):
    urls_df = segment_urls(pages_df, count_words(pages_df))
    return classify_urls(
        urls_df,
        fit_url_model(with_host_labels(urls_df, label_by_page_text(pages_df))),
        rules,
    )


def test_viterbi_finds_most_likely_segmentation():
    rng = Random(18)
    counts = {
        "".join(rng.choices("ab", k=1 + n % 4)): rng.randint(1, 30) for n in range(9)
    }

    def compute_cost(words: list[str]) -> float:
        vocab_costs = (
            log(200 / counts[word]) if word in counts else inf for word in words
        )
        return sum(
            map(min, vocab_costs, (log(200 * 10 ** len(word)) for word in words))
        )

    for text in ("".join(rng.choices("aabbc", k=8)) for _ in range(50)):
        splits = (
            offsets for size in range(8) for offsets in combinations(range(1, 8), size)
        )
        min_cost = min(
            compute_cost([text[a:b] for a, b in pairwise([0, *offsets, 8])])
            for offsets in splits
        )
        words = likeliest_words(text, counts.items(), 200)
        assert "".join(words) == text and compute_cost(words) == pytest.approx(min_cost)


def test_concatenated_names_are_segmented_and_classified(spark):
    hosts = [
        "bestonlinecasino",
        "luckybonuspoker",
        "sussexroads",
        "gardennews",
        "bestgarden",
    ]
    text = "<p>Best online lucky bonus Sussex roads garden news</p><script>luckybonus</script>"
    snippets = dict.fromkeys(hosts, "<a href=jackpot>jackpots") | dict.fromkeys(
        hosts[:2], "Jackpot!"
    )
    rows = [
        (1, f"http://{h}.example/GardenNews", f"{text} {snippets[h]} {h}")
        for h in hosts
    ]
    verdicts = rows_of(
        fit_and_classify_urls(create_pages_df(spark, rows), {}),
        "host_words",
        "path_words",
        "verdict",
    )
    assert [(words[:-1], verdict) for words, _, verdict in verdicts] == [
        (["best", "garden"], "allow"),
        (["best", "online", "casino"], "block"),
        (["garden", "news"], "allow"),
        (["lucky", "bonus", "poker"], "block"),
        (["sussex", "roads"], "allow"),
    ]
    assert all(path == ["garden", "news"] for _, path, _ in verdicts)


def test_naive_bayes_counts_each_host_once_and_scores_every_word(spark):
    schema = {"host": "STRING", "path_words": "ARRAY<STRING>", "blocked": "BOOLEAN"}
    rows = [("bad", ["x"], True), *9 * [("good", ["x"], False)], ("fine", [], False)]
    rows.append(("new", ["bad", "bad", "x"], None))
    urls_df = with_columns(
        create_literal_table(spark, schema, rows), host_words="array(host)", path="'/'"
    )
    scored_df = classify_urls(
        urls_df.filter("host = 'new'"), fit_url_model(urls_df, smoothing=1), {}
    )
    odds = 2 / 3 * ((2 / 6) / (1 / 7)) ** 2 * (2 / 6) / (2 / 7)
    assert rows_of(scored_df, "block_log_odds", "verdict") == [
        (pytest.approx(log(odds)), "block")
    ]


def test_model_trained_on_reviewed_labels_generalizes_to_held_out_hosts(spark):
    # Each synthetic host concatenates one predictive word (never a seed word) and two neutral words.
    predictive_words = {
        True: ["wager", "payday", "replica"],
        False: ["library", "museum", "recipe"],
    }
    neutral_words = "best blue city daily easy first great home local north open quick top world".split()
    rng, labels_by_url = Random(20), {}
    for blocked in 200 * [True, False]:
        words = rng.sample(
            [rng.choice(predictive_words[blocked]), *rng.sample(neutral_words, 2)], 3
        )
        labels_by_url[f"http://{''.join(words)}.example/"] = blocked
    rows = [
        (*labelled_url, index % 3 == 0)
        for index, labelled_url in enumerate(labels_by_url.items())
    ]
    counts = [
        (word, 50)
        for word in (
            *neutral_words,
            *predictive_words[True],
            *predictive_words[False],
            "example",
        )
    ]
    urls_df = segment_urls(
        create_literal_table(
            spark, {"url": "STRING", "blocked": "BOOLEAN", "held_out": "BOOLEAN"}, rows
        ),
        create_literal_table(spark, {"word": "STRING", "count": "BIGINT"}, counts),
    )
    verdicts_df = classify_urls(
        urls_df.filter("held_out"), fit_url_model(urls_df.filter("NOT held_out")), {}
    )
    assert set(rows_of(verdicts_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_parses_raw_urls_and_applies_longest_matching_rule(strained_spark):
    long_path = "/" + "ab" * 50_000
    cases = [
        (None, "", "", None),
        ("example.net/en/", "", "", None),
        (
            "http://A.Example.NET/en/x?u=http://b.org/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("://net/\n#/", "net", "/\n", "net/"),
        ("http://Äinternet/?", "Äinternet", "/", None),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/"),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/"),
        (f"http://a.org{long_path}", "a.org", long_path, None),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(strained_spark, [(None, url, None) for url, *_ in 2 * cases])
    )
    assert rows_of(
        fit_and_classify_urls(pages_df, URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == in_order((*case, URL_RULES.get(case[-1], "allow")) for case in 2 * cases)


def test_empty_input_returns_no_rows(spark):
    assert fit_and_classify_urls(create_pages_df(spark, []), URL_RULES).collect() == []


def test_page_text_labels_block_unseen_host_without_seed_words(spark):
    # Synthetic sites. No URL contains a seed word, and the last two pages were never fetched.
    neutral_words = "red blue north south".split()
    texts = {"wager": "poker", "recipe": "soup"}
    rows = [
        (1, f"http://{prefix}{word}{suffix}.example/", f"{prefix} {word} {text}")
        for word, text in texts.items()
        for prefix, suffix in combinations(neutral_words, 2)
    ]
    pages_df = create_pages_df(
        spark, [*rows, *((2, f"http://{word}red.example/", None) for word in texts)]
    )
    assert rows_of(
        fit_and_classify_urls(pages_df, {}).filter("page_id = 2"), "host", "verdict"
    ) == [
        ("recipered.example", "allow"),
        ("wagerred.example", "block"),
    ]
    labelled_df = with_host_labels(
        segment_urls(pages_df, count_words(pages_df)), label_by_page_text(pages_df)
    )
    assert rows_of(cross_validate(labelled_df, folds=2)) == [(12, 6, 6, 1, 1)]


def test_segmentation_handles_long_letter_runs_and_words(spark):
    long_word = "donaudampfschifffahrtsgesellschaft𝒳"
    segmentations = [["x" * size, "casino", long_word] for size in (1, 50, 60, 100_000)]
    pages_df = create_pages_df(
        spark,
        [(1, f"http://a.org/{''.join(words)}", long_word) for words in segmentations],
    )
    assert rows_of(segment_urls(pages_df, count_words(pages_df)), "path_words") == list(
        zip(segmentations)
    )


def test_large_rule_set_is_joined_as_dataframe(strained_spark):
    pages_df = create_pages_df(
        strained_spark, [(n, f"http://www.{n}.org/a/b", None) for n in (7, 8, 200_000)]
    )
    rules_df = strained_spark.range(100_000).selectExpr(
        "id || '.org/' AS rule", "'block' AS verdict"
    )
    extra_rules_sql = (
        "VALUES ('7.org/a', 'allow'), ('8.org/', 'allow'), ('org/a/c', 'block')"
    )
    assert rows_of(
        fit_and_classify_urls(
            pages_df, rules_df.union(strained_spark.sql(extra_rules_sql))
        ),
        "rule",
        "verdict",
    ) == [
        ("7.org/a", "allow"),
        ("8.org/", "block"),
        (None, "allow"),
    ]
    with pytest.raises(DataError, match="a host and a path"):
        fit_and_classify_urls(pages_df, {"example.org": "block"})


def test_query_matches_reference_implementation(spark, sample):
    find_letter_runs = re.compile(r"[^\W\d_]+").findall
    markup_pattern = re.compile(r"(?is)<(script|style)\b.*?(?:</\1>|\Z)|<[^<>]*>|&\w+;")
    urls = {}
    counts = Counter()
    seed_flags_by_host = defaultdict(list)
    for row in read_rows(sample, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", row["url"]).groups()
        urls[row["page_id"]] = (host := host.lower()), path
        words = set(find_letter_runs(markup_pattern.sub(" ", row["html"]).lower()))
        counts.update(words - set(find_letter_runs(host)))
        seed_flags_by_host[host].append(not words.isdisjoint(SEED_WORDS))
    total = counts.total()
    counts.update(dict.fromkeys(SEED_WORDS, total / 10_000))

    @cache
    def segment(text: str) -> tuple[float, tuple[str, ...]]:
        candidates = [(0.0, ())] * (not text)
        for start in range(len(text)):
            (cost, words), last_word = segment(text[:start]), text[start:]
            candidates.append(
                (
                    cost + log(total / (counts[last_word] or 10 ** -len(last_word))),
                    (*words, last_word),
                )
            )
        return min(candidates, key=lambda candidate: round(candidate[0], 9))

    def tokenize_url(host: str, path: str) -> list[str]:
        return [
            word
            for run in find_letter_runs(f"{host} {path}".lower())
            for word in segment(run)[1]
        ]

    labels = {
        host: 2 * sum(flags) >= len(flags) for host, flags in seed_flags_by_host.items()
    }
    host_word_pairs = {
        (host, word)
        for host, path in urls.values()
        for word in tokenize_url(host, path)
    }
    allow_counts, block_counts = (
        Counter(word for host, word in host_word_pairs if labels[host] == label)
        for label in (0, 1)
    )
    smoothing_mass = 0.1 * len(allow_counts | block_counts)
    class_counts = Counter(labels.values())
    expected = []
    for page_id, (host, path) in sorted(urls.items()):
        log_odds = log((class_counts[True] + 0.1) / (class_counts[False] + 0.1)) + sum(
            log(
                (block_counts[w] + 0.1)
                / (block_counts.total() + smoothing_mass)
                / (allow_counts[w] + 0.1)
                * (allow_counts.total() + smoothing_mass)
            )
            for w in tokenize_url(host, path)
        )
        suffixes = [
            host.split(".", n_splits)[-1] + path
            for n_splits in range(host.count(".") + 1)
        ]
        matching_rules = (
            rule for rule in URL_RULES if any(url.startswith(rule) for url in suffixes)
        )
        rule = max(matching_rules, key=len, default=None)
        verdict = URL_RULES.get(rule, "block" if log_odds > 0 else "allow")
        expected.append(
            (page_id, host, path, rule, verdict, pytest.approx(log_odds, abs=1e-6))
        )
    assert rows_of(url_verdicts(spark, sample)) == expected
    assert {verdict for *_, rule, verdict, _ in expected if not rule} == {
        "allow",
        "block",
    }
