"""Test the shared operators against brute-force results on the default and hot-key code paths."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.support.results import in_order, rows_of
from tollbook import settings
from tollbook.operators.measures import DISTINCT_IDS
from tollbook.operators.numbering import get_next_id, with_row_numbers
from tollbook.operators.periods import PERIOD_COLUMNS, join_effective_period
from tollbook.operators.selection import exact_median, find_values_at_ranks
from tollbook.operators.sequences import (
    Sequences,
    running_max,
    running_min,
    running_sum,
)
from tollbook.operators.skew import find_hot_keys, lookup_join, measure_bytes
from tollbook.plans.reports.summaries import summarize_ledger, with_shared_totals
from tollbook.sources.tables import create_literal_table, read_model


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def create_skewed_facts_df(session, num_rows: int):
    """Create a fact table where about a third of the rows have key 7 and 1 in 15 has a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % 1000 END AS key"
    return session.range(num_rows).selectExpr("id AS payment_id", key_expr)


def test_find_hot_keys_flags_only_skewed_keys(strained_spark):
    facts_df = create_skewed_facts_df(strained_spark, 30_000)
    hot_df = facts_df.filter(find_hot_keys(facts_df, ["key"]).condition)
    hot_keys = {key for (key,) in hot_df.select("key").collect()}
    assert {7, None} <= hot_keys and len(hot_keys) < 40
    assert find_hot_keys(facts_df, ["payment_id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(session, how):
    facts_df = create_skewed_facts_df(session, 3000)
    lookup_df = session.range(1000).selectExpr("id div 2 AS key", "id AS value")
    expected_df = facts_df.join(lookup_df, "key", how)
    assert rows_of(
        lookup_join(facts_df, lookup_df, ["key"], how), *expected_df.columns
    ) == rows_of(expected_df)


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(settings.HOT_KEY_ROWS, "1000")
    lookup_df = session.range(1000).selectExpr("id AS key")
    joined_df = lookup_join(
        create_skewed_facts_df(session, 30_000), lookup_df, ["key"], "left"
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 30_000 / 4


@pytest.mark.parametrize(
    "holder",
    ["{}", "binary({})", "array(array(NULL, {}))", "struct(1, {})", "map('key', {})"],
)
def test_measure_bytes_includes_variable_length_and_nested_values(spark, holder):
    value_expr = holder.format("repeat('é', 5000)")
    lookup_df = spark.range(4).selectExpr(
        "id", f"IF(id > 0, {value_expr}, NULL) AS item"
    )
    assert 30_000 < measure_bytes(lookup_df) < 31_000


def test_sequences_aggregate_preceding_and_following_rows(session):
    rng = Random(1)
    rows = [
        (rng.choice([1, None, rng.randrange(200)]), rng.randrange(3), row_id, value)
        for row_id in range(600)
        for value in [rng.choice([None, rng.randrange(-50, 50)])]
    ]
    df = create_literal_table(
        session, dict.fromkeys(["key", "time", "id", "value"], "BIGINT"), rows
    )
    result_df = (
        Sequences.of(df, ["key"], ["time", "id"])
        .preceding(so_far=running_sum("value"), record=running_max("value"))
        .following(lowest_ahead=running_min("value"))
        .rows()
    )

    def compute_expected_row(row: tuple) -> tuple:
        group_rows = [
            other for other in rows if other[0] == row[0] and other[3] is not None
        ]
        preceding = [other[3] for other in group_rows if other[1:3] < row[1:3]]
        following = [other[3] for other in group_rows if other[1:3] > row[1:3]]
        return (
            *row,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert rows_of(result_df) == in_order(map(compute_expected_row, rows))


def test_hot_key_sequence_splits_evenly_with_tied_timestamps(strained_spark):
    facts_df = create_skewed_facts_df(strained_spark, 30_000).selectExpr(
        "*", "0 AS time"
    )
    blocks_df = Sequences.of(facts_df, ["key"], ["time", "payment_id"]).blocks
    assert max(size for _, size in blocks_df.groupBy("_block").count().collect()) < 3000


def test_join_effective_period_selects_latest_covering_period(session):
    rng = Random(2)

    def generate_timestamp() -> datetime:
        span = 10 ** rng.choice([1, 3, 8, 14, 16])
        return datetime(1970, 1, 1) + timedelta(microseconds=rng.randint(-span, span))

    def generate_account_id() -> int:
        return rng.choice([1, rng.randrange(40)])

    periods = [
        (generate_account_id(), i, generate_timestamp(), generate_timestamp(), i)
        for i in range(200)
    ]
    boundaries = [
        (period[0], boundary) for period in periods for boundary in period[2:4]
    ]
    event_keys = [
        *boundaries,
        *((generate_account_id(), generate_timestamp()) for _ in range(400)),
        (None, generate_timestamp()),
    ]
    events = [(i, *event_key) for i, event_key in enumerate(event_keys)]

    def find_effective_tariff(account_id: int | None, ts: datetime) -> int | None:
        covering = [
            (p[2], p[1]) for p in periods if p[0] == account_id and p[2] <= ts < p[3]
        ]
        return max(covering)[1] if covering else None

    key_type, time_type = "BIGINT", "TIMESTAMP_NTZ"
    period_schema = dict(
        zip(PERIOD_COLUMNS, [key_type, key_type, time_type, time_type], strict=True)
    )
    result_df = join_effective_period(
        create_literal_table(
            session,
            {"payment_id": key_type, "account_id": key_type, "created_at": time_type},
            events,
        ),
        create_literal_table(session, period_schema | {"tariff_id": key_type}, periods),
    )
    expected = [
        (i, find_effective_tariff(account_id, ts)) for i, account_id, ts in events
    ]
    assert rows_of(result_df, "payment_id", "tariff_id") == expected


def test_row_numbers_follow_sort_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(2000).selectExpr("id % 3 AS kind", "-id AS id")
    numbered_rows = rows_of(with_row_numbers(df, ["kind", "id"], "number", start=10))
    assert [number for _, _, number in numbered_rows] == list(range(10, 2010))


def test_next_id_starts_at_one_for_empty_table(spark):
    assert get_next_id(spark.range(0), "id") == 1
    assert get_next_id(spark.range(5, 9), "id") == 9


def test_values_at_ranks_are_exact_over_full_bigint_range(spark):
    rng = Random(3)
    values = [-(2**63), 2**63 - 1, *(rng.randint(-(2**62), 2**62) for _ in range(200))]
    values += [
        2**61 + rng.randrange(10**digits) for digits in (1, 6, 12) for _ in range(200)
    ]
    df = create_literal_table(spark, {"number": "BIGINT"}, [(None,), *zip(values)])
    ranks = [1, 300, 450, len(values)]
    actual = find_values_at_ranks(df, "number", lambda count: [0, *ranks, count + 1])
    assert actual == [sorted(values)[rank - 1] for rank in ranks]


@pytest.mark.parametrize(
    ("amounts", "median"),
    [
        (["1.00", "1.01"], "1.01"),
        (["-1.00", "-1.01"], "-1.01"),
        (["5", "5", "5", "9999999999999999.99"], "5"),
        (
            [f"9999999999999999.{cents}" for cents in (97, 98, 99)],
            "9999999999999999.98",
        ),
    ],
)
def test_exact_median(spark, amounts, median):
    df = create_literal_table(
        spark, {"amount": "DECIMAL(18,2)"}, zip(map(Decimal, amounts))
    )
    assert exact_median(df, "amount") == Decimal(median)


def test_bitmaps_count_negative_sparse_and_extreme_ids_exactly(spark, book):
    rng = Random(4)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-66, 66),
        *(rng.getrandbits(62) for _ in range(50)),
    ]
    payments = [
        {"account_id": rng.choice(ids), "payment_system_id": rng.choice(ids[1:])}
        | {
            "tariff_id": n % 3,
            "status": rng.choice(["succeeded", "succeeded", "failed"]),
        }
        for n in range(1500)
    ]
    valid_by_tariff = [
        [row for row in payments[n::3] if row["status"] == "succeeded"]
        for n in range(3)
    ]
    expected = [
        (
            n,
            len(rows),
            *(
                len({row[key] for row in rows} - {None})
                for key in DISTINCT_IDS.values()
            ),
        )
        for n, rows in enumerate(valid_by_tariff)
    ]
    tables = read_model(spark, book(payments=payments))
    for source in (tables, with_shared_totals(tables)):
        summary_df = summarize_ledger(
            spark, source, ["tariff_id"], list(DISTINCT_IDS), True
        )
        assert (
            rows_of(summary_df, "tariff_id", "successful_payments", *DISTINCT_IDS)
            == expected
        )
