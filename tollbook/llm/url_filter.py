"""URL filtering with allow/block rules and a word-based classifier as the fallback.

Names such as `bestonlinecasino` are segmented into their most likely words with a unigram model,
and multinomial naive Bayes scores the host and path words. Word counts, weights and rules are
joined as DataFrames, so they have no size limit. Each distinct name is segmented only once.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from math import inf, log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.errors import DataError
from tollbook.functions.columns import with_columns, aliased_columns, quoted, union_all
from tollbook.llm.frames import attach, unpack_row
from tollbook.llm.workers import apply_row_udf
from tollbook.operators.skew import lookup_join
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import create_literal_table

# Keywords that indicate gambling, pornography, drug sales, advertising, spam or piracy.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
    *("keygen", "warez"),
)

# A name is a run of letters of any length. A word's join key is its first `_KEY_LETTERS` letters.
_NAME_PATTERN = r"r'\p{L}+'"
_KEY_LETTERS = 24
_SEED_SHARE = 1e-4
_MARKUP_PATTERN = r"r'(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&\w+;'"
_VISIBLE_TEXT = f"regexp_replace(html, {_MARKUP_PATTERN}, ' ')"


class UrlModel(NamedTuple):
    """Naive Bayes model whose block log odds are `prior` plus each word's weight in `weights`."""

    prior: float
    weights: DataFrame


def split_urls(df: DataFrame) -> DataFrame:
    """Parse `url` into `host` (with A-Z lowercased) and `path` (without query or fragment).

    The host is everything between the first `://` and the path. Both are empty without a `://`.
    """
    url_part_expr = (
        "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')".format
    )
    host_expr = (
        f"translate({url_part_expr(1)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return with_columns(df, host=host_expr, path=url_part_expr(2))


def count_words(pages_df: DataFrame) -> DataFrame:
    """Return each `word` in the pages' visible text with its document frequency as `count`.

    Names in a page's own host are excluded: sites mention their own names, which would otherwise
    be treated as vocabulary words.
    """
    word_expr = f"explode(array_except({_extract_names(_VISIBLE_TEXT)}, {_extract_names('host')}))"
    return (
        split_urls(pages_df)
        .select(*aliased_columns(word=word_expr))
        .groupBy("word")
        .count()
    )


def segment_urls(
    df: DataFrame, word_counts_df: DataFrame, known_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Add `host` and `path`, plus their ordered word arrays `host_words` and `path_words`.

    `word_counts_df` has columns `word` and `count`. `known_words` receive a pseudocount, so they
    are likely even if missing from it. URLs and words have no length limit, and segmentation time
    is linear in URL length.
    """
    urls_df = split_urls(df).select(F.struct("*").alias("row"), "host", "path")
    urls_df = materialize(
        with_columns(urls_df, row_no="monotonically_increasing_id()"), "urls"
    )
    explode_names_expr = f"posexplode(concat({_extract_names('host')}, {_extract_names('path')})) AS (place, name)"
    names_df = with_columns(urls_df, host_names=f"size({_extract_names('host')})")
    names_df = names_df.selectExpr("row_no", "host_names", explode_names_expr)
    name_words_df = _segment_names(
        names_df.select("name").distinct(), word_counts_df, known_words
    )
    words_expr = "flatten(sort_array(collect_list(IF({}, struct(place, words), NULL))).words)".format
    host_condition = "place < host_names"
    url_words_df = (
        attach(names_df, name_words_df, ["name"], "inner", "row_no")
        .groupBy("row_no")
        .agg(
            *aliased_columns(
                host_words=words_expr(host_condition),
                path_words=words_expr(f"NOT {host_condition}"),
            )
        )
    )
    segmented_df = with_columns(
        urls_df.join(url_words_df, "row_no", "left"),
        host_words="coalesce(host_words, array())",
        path_words="coalesce(path_words, array())",
    )
    return materialize(
        unpack_row(segmented_df, "host_words", "path_words"), "segmented"
    )


def label_by_page_text(
    pages_df: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
    min_fraction: float = 0.5,
) -> DataFrame:
    """Derive a `blocked` label from page content for each `host` with non-empty pages.

    A host is blocked if at least `min_fraction` of those pages contain a seed word. These are weak
    labels, used in the absence of reviewed ones. They do not depend on the words in the URL, so the
    model must learn which of those are predictive.
    """
    seed_pattern = rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, seed_words))})(?!\p{{L}})"
    match_rate_expr = f"avg(int(lower({_VISIBLE_TEXT}) RLIKE {quoted(seed_pattern)}))"
    non_empty_df = split_urls(pages_df).filter("html <> '' AND host <> ''")
    return non_empty_df.groupBy("host").agg(
        *aliased_columns(blocked=f"{match_rate_expr} >= {min_fraction}")
    )


def with_host_labels(segmented_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join segmented URLs to their host's `blocked` label, dropping unlabelled hosts."""
    urls_df = segmented_df.select("host", "path", "host_words", "path_words")
    return attach(urls_df, labels_df, ["host"], "inner", "path")


def fit_url_model(labelled_df: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Fit a naive Bayes model on segmented URLs with a non-null `blocked` label.

    Each host contributes one example per label with its words deduplicated, so large and small
    sites are weighted equally. Word weights are empty unless both labels occur.
    """
    examples_df = with_columns(
        labelled_df.filter("blocked IS NOT NULL"), host="unhex(md5(host))"
    )
    label_aggs = aliased_columns(bad="count_if(blocked)", good="count_if(NOT blocked)")
    [host_counts] = (
        examples_df.select("host", "blocked").distinct().agg(*label_aggs).collect()
    )
    words_df = examples_df.selectExpr(
        "host", "blocked", "explode(concat(host_words, path_words)) AS word"
    )
    counts_df = materialize(
        words_df.distinct().groupBy("word").agg(*label_aggs), "word-labels"
    )
    total_exprs = (
        f"coalesce(sum({label} + {smoothing}D), 1)" for label in ("bad", "good")
    )
    [(total_blocked, total_allowed)] = counts_df.selectExpr(*total_exprs).collect()
    weight_expr = f"ln((bad + {smoothing}D) / (good + {smoothing}D) * {total_allowed / total_blocked}D)"
    weights_df = counts_df.filter(F.lit(min(host_counts) > 0)).select(
        "word", *aliased_columns(weight=weight_expr)
    )
    return UrlModel(
        log((host_counts.bad + smoothing) / (host_counts.good + smoothing)), weights_df
    )


def classify_urls(
    segmented_df: DataFrame, model: UrlModel, rules: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Add the matching `rule`, the `verdict` (`allow` or `block`) and the model's `block_log_odds`.

    `rules` maps each `rule`, such as `example.net/en/`, to a `verdict`. A rule matches URLs on its
    host or any subdomain by path prefix. The longest rule takes precedence, with ties broken by
    the longer host, then in favour of `block`. If no rule matches, the URL is blocked when its log
    odds are positive.

    Unknown words have zero weight, so a null or malformed URL is scored with the prior. Each input
    row produces one output row, and empty input returns an empty result. Existing columns with the
    same names as the added ones are overwritten.
    """
    urls_df = segmented_df.selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS row_no"
    )
    urls_df = materialize(urls_df, "urls")
    words_df = urls_df.selectExpr(
        "row_no", "explode(concat(row.host_words, row.path_words)) AS word"
    )
    weighted_df = lookup_join(words_df, model.weights, ["word"], spread_by="row_no")
    # Sum as decimals so the result does not depend on aggregation order.
    weight_sums_df = weighted_df.groupBy("row_no").agg(
        *aliased_columns(evidence="sum(CAST(weight AS DECIMAL(18, 9)))")
    )
    joined_df = urls_df.join(weight_sums_df, "row_no", "left").join(
        _match_rules(urls_df, rules), "row_no", "left"
    )
    scored_df = with_columns(
        joined_df, block_log_odds=f"{model.prior}D + coalesce(evidence, 0)"
    )
    classified_df = with_columns(
        scored_df, verdict="coalesce(verdict, IF(block_log_odds > 0, 'block', 'allow'))"
    )
    return unpack_row(classified_df, "rule", "verdict", "block_log_odds")


def cross_validate(labelled_df: DataFrame, folds: int = 4) -> DataFrame:
    """Run k-fold cross-validation grouped by host and return a single row of metrics.

    Precision is null if no URL is predicted as blocked; recall is null if none is labelled blocked.
    """
    labelled_df = materialize(
        with_columns(labelled_df, fold=f"crc32(binary(host)) % {folds}"), "labelled"
    )
    predictions_df = union_all(
        classify_urls(
            labelled_df.filter(held_out_expr),
            fit_url_model(labelled_df.filter(f"NOT {held_out_expr}")),
            {},
        )
        for held_out_expr in (f"fold = {fold}" for fold in range(folds))
    )
    true_positives_expr = "count_if(blocked AND verdict = 'block')"
    return predictions_df.agg(
        *aliased_columns(
            urls="count(*)",
            labelled_block="count_if(blocked)",
            judged_block="count_if(verdict = 'block')",
            precision=f"try_divide({true_positives_expr}, count_if(verdict = 'block'))",
            recall=f"try_divide({true_positives_expr}, count_if(blocked))",
        )
    )


def likeliest_words(
    name: str, known: Sequence[tuple[str, float]], total: float
) -> list[str]:
    """Segment `name` with the Viterbi algorithm, given `known` word counts and the corpus `total`.

    An unknown word's probability drops tenfold per letter. Ties favour the longer last word.
    """
    word_costs = {word: log(total / count) for word, count in known}
    word_lengths = set(map(len, word_costs))
    best_paths = [(0.0, 0)]
    best_unknown = (inf, 0)
    for stop in range(1, len(name) + 1):
        # The best unknown word ending here either extends the previous one or starts a new one.
        cost, start = min(best_unknown, (best_paths[-1][0] + log(total), stop - 1))
        best_unknown = cost + log(10), start
        starts = (stop - length for length in word_lengths if length <= stop)
        candidates = (
            (best_paths[start][0] + word_costs.get(name[start:stop], inf), start)
            for start in starts
        )
        best_paths.append(min([best_unknown, *candidates]))
    words, stop = [], len(name)
    while stop:
        _, start = best_paths[stop]
        words.append(name[start:stop])
        stop = start
    return words[::-1]


def _extract_names(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), {_NAME_PATTERN}, 0)"


def _segment_names(
    names_df: DataFrame, word_counts_df: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Segment each distinct `name` into `words`, joining only the counts for its substrings."""
    spark = names_df.sparkSession
    counts_df = materialize(
        word_counts_df.select("word", "count").filter("count > 0"), "word-counts"
    )
    total = max(
        counts_df.selectExpr("coalesce(sum(count), 0)").collect()[0][0], 1 / _SEED_SHARE
    )
    seed_counts = [(word, total * _SEED_SHARE) for word in known_words]
    counts_df = counts_df.unionByName(
        create_literal_table(spark, {"word": "STRING", "count": "DOUBLE"}, seed_counts)
    )
    # Use a surrogate key to avoid copying the full name onto every substring row.
    names_df = materialize(
        with_columns(names_df, name_no="monotonically_increasing_id()"), "names"
    )
    lookahead_expr = f"explode(array_distinct(regexp_extract_all(name, '(?=(.{{1,{_KEY_LETTERS}}})).')))"
    prefixes_expr = (
        "explode(transform(sequence(1, length(ahead)), size -> left(ahead, size)))"
    )
    keys_df = names_df.select("name_no", *aliased_columns(ahead=lookahead_expr)).select(
        "name_no", *aliased_columns(key=prefixes_expr)
    )
    vocabulary_df = with_columns(counts_df, key=f"left(word, {_KEY_LETTERS})")
    candidates_df = vocabulary_df.join(keys_df.select("key").distinct(), "key")
    candidates_df = candidates_df.groupBy("key", "word").agg(
        *aliased_columns(count="sum(count)")
    )
    counts_by_name = attach(
        keys_df, candidates_df, ["key"], "inner", "name_no"
    ).groupBy("name_no")
    counts_by_name = counts_by_name.agg(
        *aliased_columns(known="map_from_entries(collect_set(struct(word, count)))")
    )
    segment_fn = partial(likeliest_words, total=total)
    words_col = apply_row_udf(
        spark, segment_fn, "ARRAY<STRING>", "name", "coalesce(known, map())"
    )
    return names_df.join(counts_by_name, "name_no", "left").select(
        "name", words_col.alias("words")
    )


def _match_rules(urls_df: DataFrame, rules: DataFrame | Mapping[str, str]) -> DataFrame:
    """Return the highest-priority `rule` and `verdict` per `row_no`, joining on domain suffix."""
    if isinstance(rules, Mapping):
        schema = {"rule": "STRING", "verdict": "STRING"}
        rules = create_literal_table(urls_df.sparkSession, schema, rules.items())
    rules = with_columns(
        rules.select("rule", "verdict"), domain="substring_index(rule, '/', 1)"
    )
    valid_condition = "contains(rule, '/') AND verdict IN ('allow', 'block')"
    [(n_invalid, max_domain_labels)] = rules.selectExpr(
        f"count_if(({valid_condition}) IS NOT TRUE)",
        "coalesce(max(regexp_count(domain, '[.]')), 0) + 1",
    ).collect()
    if n_invalid:
        raise DataError(
            "a rule is a host and a path, and its verdict is allow or block"
        )

    suffixes_expr = f"transform(sequence(1, {max_domain_labels}), n -> substring_index(row.host, '.', -n))"
    domains_df = urls_df.select(
        "row_no",
        "row.path",
        *aliased_columns(domain=f"explode(array_distinct({suffixes_expr}))"),
    )
    path_condition = "startswith(path, substring(rule, length(domain) + 1))"
    matched_df = lookup_join(
        domains_df, rules, ["domain"], spread_by="row_no", where=path_condition
    )
    best_rule_expr = (
        "max_by(struct(rule, verdict), struct(length(rule), length(domain), verdict))"
    )
    return (
        matched_df.groupBy("row_no")
        .agg(*aliased_columns(winner=best_rule_expr))
        .select("row_no", "winner.*")
    )
