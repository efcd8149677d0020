"""CSV in and out. The damaged records and values here are made up for the tests."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.csv_by_hand import parse_record, split_fields, typed_value
from tests.support.delivery import VALID_DELIVERY, build_delivery
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows, write_tables
from tollbook.errors import StorageError
from tollbook.functions.csv_text import is_simple_record, split_record, cast_field
from tollbook.model import rules, schemas
from tollbook.model.schemas import MODEL_SCHEMAS, get_delivery_schema, primary_key
from tollbook.plans.loading.deliveries import read_delivery
from tollbook.plans.loading.export import export_model_csv
from tollbook.plans.loading.pricing_audit import delivered_pricing_audit
from tollbook.plans.loading.records import cast_records
from tollbook.plans.loading.reload import reload_model_from_csv
from tollbook.plans.loading.typed_loads import (
    key_violations,
    load_accounts_csv,
    load_payments_csv,
)
from tollbook.sources.csv_files import read_csv, read_table_csv, write_csv
from tollbook.sources.releases import Release
from tollbook.sources.tables import create_literal_table, read_model

EDGE_CASE_FIELDS = [
    *[
        "0",
        "-0",
        "+7",
        "007",
        "2.0",
        " 1",
        "1 ",
        "1\n",
        "١",
        "1_000",
        "0x1F",
        "1d",
        "-",
        ".",
    ],
    *["9223372036854775807", "9223372036854775808", "-9223372036854775808"],
    *[
        "0.0019999999999999983",
        "0.005",
        "-0.005",
        ".5",
        "5.",
        "6.8e-05",
        "1E+2",
        "1e",
        "e1",
        "nan",
    ],
    *["Infinity", "9.9999995", "9.9999994", "9999999999999999.995"],
    *["0e99", "1e400", "1e-999999999"],
    *["2024-02-29", "2023-02-29", "0000-01-01", "2024-1-1", "2024-03-10 02:30:00"],
    *[
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00",
    ],
    *["2024-01-01 00:00:00.", "2024-01-01 23:59:59.999999999", "2024-01-01 00:00:60"],
    *["true", "FALSE", "tRuE", "t", "yes", "falſe"],
]


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def damaged(sample, tmp_path_factory):
    """Write the sample records plus an extra delivery in which most records are corrupted."""
    rng = Random(5)

    def corrupt_record(text: str) -> str:
        if rng.random() < 0.5:
            offset = rng.randrange(len(text) + 1)
            inserted_text = rng.choice(['"', '""', ",", "\n", "\r", "\\", "", ""])
            return text[:offset] + inserted_text + text[offset:]
        fields = text.split(",")
        index = rng.randrange(len(fields))
        quoted = f'"{fields[index]}"'
        fields[index] = rng.choice(
            [rng.choice(EDGE_CASE_FIELDS), quoted, quoted, "", '""']
        )
        return ",".join(fields)

    records = read_rows(sample, "csv_records")
    corrupted = [
        row
        | {
            "record_id": -number,
            "delivery_no": 9,
            "record_text": corrupt_record(row["record_text"]),
        }
        for number, row in enumerate(records, start=1)
    ]
    long_field = '"' + 'a,""' * 200_000 + '"'
    extras = [
        {
            "delivery_no": 9,
            "target_table": "accounts",
            "record_text": f"1,,,{long_field},,,,",
        },
        {"delivery_no": 10, "target_table": "notes"},
    ]
    extras = [
        row | {"record_id": 10**15 + n, "record_no": 2} for n, row in enumerate(extras)
    ]
    return write_tables(
        tmp_path_factory.mktemp("damaged"), csv_records=records + corrupted + extras
    )


@pytest.fixture(scope="module")
def by_hand(damaged):
    """Return reference parser results as (delivery number, table, record ID, values or None)."""
    return [
        (
            row["delivery_no"],
            table,
            row["record_id"],
            parse_record(row["record_text"], table),
        )
        for row in read_rows(damaged, "csv_records")
        if row["record_no"] != 1 and (table := row["target_table"]) in MODEL_SCHEMAS
    ]


def count_key_occurrences(parsed_records: list) -> Counter:
    return Counter(
        (delivery_no, table, rule, value)
        for delivery_no, table, _, row in parsed_records
        if row
        for rule, columns in rules.keys(table).items()
        if None not in (value := tuple(row[name] for name in columns))
    )


def test_fields_are_cast_strictly(spark):
    dtypes = [
        schemas.ID,
        schemas.MONEY,
        schemas.RATE,
        schemas.DATE,
        schemas.TIME,
        schemas.FLAG,
    ]
    fields = {
        t: split_record("text", f"array('{t}')", is_simple_record("text", [t]))
        for t in dtypes
    }
    cast_exprs = [cast_field(f"({fields[dtype]})[0]", dtype) for dtype in dtypes]
    text_df = create_literal_table(spark, {"text": "STRING"}, zip(EDGE_CASE_FIELDS))
    for text, *values in text_df.selectExpr("text", *cast_exprs).collect():
        assert values == [
            parse_or_none(typed_value, text, dtype) for dtype in dtypes
        ], text


@pytest.mark.parametrize(
    ("load", "table"),
    [(load_accounts_csv, "accounts"), (load_payments_csv, "payments")],
)
def test_typed_loads_match_reference_parser(
    spark, damaged, by_hand, output, load, table
):
    loaded_df = load(spark, damaged, output)
    expected, rejected_ids = [], []
    for delivery_no, target_table, record_id, row in by_hand:
        if target_table != table:
            continue
        if row is None or (table == "payments" and None in row.values()):
            rejected_ids.append((record_id,))
            continue
        row = row | {"record_id": record_id, "delivery_no": delivery_no}
        if table == "payments":
            row["platform_margin_rate"] = (
                row["client_fee_rate"] - row["provider_cost_rate"]
            )
        expected.append([row[name] for name in loaded_df.columns])

    assert rows_of(loaded_df) == in_order(expected)
    quarantine_df = Release(spark, output)[f"quarantined_{table}_records"]
    assert rows_of(quarantine_df.dropna(), "record_id") == in_order(rejected_ids)
    assert {("broken_quoting",), ("field_count",)} < set(
        rows_of(quarantine_df, "reason")
    )


def test_key_violations_match_reference_counts(spark, damaged, by_hand):
    duplicates = [
        (key[:3], count)
        for key, count in count_key_occurrences(by_hand).items()
        if count > 1
    ]
    expected = [
        (delivery_no, table, rule, len(group_sizes), sum(group_sizes))
        for delivery_no in (1, 2, 3, 4, 9, 10)
        for table in MODEL_SCHEMAS
        for rule in rules.keys(table)
        for group_sizes in [
            [count for key, count in duplicates if key == (delivery_no, table, rule)]
        ]
    ]
    assert len(expected) == 6 * 17
    assert rows_of(key_violations(spark, damaged)) == in_order(expected)


def violates_row_rule(table: str, row: dict) -> bool:
    """Check for a row-level rule violation using an independent reference implementation."""
    non_null = {name: value for name, value in row.items() if value is not None}
    if row.keys() - non_null.keys() - {"closed_at", "max_monthly_volume"}:
        return True
    for name, value in non_null.items():
        if isinstance(value, str) and len(value) > rules.MAX_LENGTHS.get(
            name, len(value)
        ):
            return True
        if isinstance(value, Decimal) and (
            value < 0 or name.endswith("rate") and value >= 1
        ):
            return True
    match table:
        case "accounts":
            closed_at = row["closed_at"]
            return not (
                row["company_size"] in ("small", "medium", "large")
                and row["account_status"] == ("churned" if closed_at else "active")
                and (closed_at is None or closed_at > row["created_at"])
            )
        case "payment_system_volume_tiers":
            upper_bound = non_null.get("max_monthly_volume", Decimal("Infinity"))
            return upper_bound <= row["min_monthly_volume"]
        case "subscriptions":
            dates_ordered = row["purchased_at"] <= row["valid_from"] < row["paid_till"]
            return not dates_ordered or row["status"] not in (
                "active",
                "expired",
                "cancelled",
            )
        case "account_risk_profiles":
            return (
                row["risk_level"] not in ("low", "medium", "high")
                or row["risk_score"] > 1
            )
        case "checkout_requests":
            return row["status"] not in ("new", "in_progress", "approved", "rejected")
        case "payments":
            client_fee, provider_fee, platform_fee, net_amount = (
                row[name] for name in row if "_amount" in name
            )
            is_valid = row["status"] == "succeeded" and not row["is_deleted"]
            return not (
                row["status"] in ("succeeded", "failed", "refunded", "pending")
                and row["client_fee_rate"] >= row["provider_cost_rate"]
                and client_fee >= provider_fee
                and abs(client_fee - provider_fee - platform_fee) <= Decimal("0.01")
                and (
                    is_valid
                    or not any([client_fee, provider_fee, platform_fee, net_amount])
                )
            )
    return False


def test_reload_report_matches_reference_validation(strained_spark, damaged, by_hand):
    key_counts = count_key_occurrences(by_hand)

    def violates_constraints(delivery_no: int, table: str, row: dict) -> bool:
        duplicate_flags = (
            key_counts[delivery_no, table, rule, tuple(row[name] for name in columns)]
            > 1
            for rule, columns in rules.keys(table).items()
        )
        orphan_flags = (
            key_counts[delivery_no, parent, "primary_key", (row[column],)] == 0
            for column, parent in rules.foreign_keys(table)
        )
        return (
            violates_row_rule(table, row) or any(duplicate_flags) or any(orphan_flags)
        )

    counts = {
        (delivery_no, table): [0, 0, 0]
        for delivery_no in (1, 2, 3, 4, 9, 10)
        for table in MODEL_SCHEMAS
    }
    for delivery_no, table, _, row in by_hand:
        flags = [
            True,
            not row,
            bool(row) and violates_constraints(delivery_no, table, row),
        ]
        for index, flag in enumerate(flags):
            counts[delivery_no, table][index] += flag
    rejected = {
        delivery_no
        for (delivery_no, _), (_, *error_counts) in counts.items()
        if any(error_counts)
    }
    accepted = {delivery_no for delivery_no, *_ in by_hand} - rejected
    assert accepted and len(rejected) > 1

    assert rows_of(reload_model_from_csv(strained_spark, damaged)) == in_order(
        (
            delivery_no,
            table,
            *totals,
            delivery_no in accepted,
            delivery_no == max(accepted),
        )
        for (delivery_no, table), totals in counts.items()
    )


def test_reload_replaces_all_tables_atomically(spark, book, output):
    reload_model_from_csv(spark, book(csv_records=build_delivery(1)), output)
    invalid_delivery = build_delivery(
        2,
        tariffs=["40,Max,5,text,true"],
        payment_system_volume_tiers=["+3,2,B,5,4,0.02"],
        checkout_requests=["1,1,77,2024-01-01 00:00:00,new,text", "2,1"],
    )
    report_df = reload_model_from_csv(spark, book(csv_records=invalid_delivery), output)
    assert set(rows_of(report_df, "accepted", "is_live")) == {(False, False)}

    release = Release(spark, output)
    assert rows_of(release["refused_records"], "record_text", "reasons") == [
        ("+3,2,B,5,4,0.02", ["repeated:primary_key", "value:band_not_empty"]),
        ("1,1,77,2024-01-01 00:00:00,new,text", ["orphan:requested_payment_system_id"]),
        ("2,1", ["field_count"]),
        ("3,2,A,0,,0.02", ["repeated:primary_key"]),
    ]
    assert rows_of(release["tariffs"], "tariff_name") == [("Plus",)]
    assert rows_of(release["payments"], "platform_margin_rate") == [(Decimal("0.008"),)]
    assert release.notes["live_delivery"] == 1
    assert release.notes["next_ids"] == {
        table: (
            parse_record(records[-1], table)[primary_key(table)] + 1 if records else 1
        )
        for table, records in VALID_DELIVERY.items()
    }


def test_reads_records_across_input_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    [account] = VALID_DELIVERY["accounts"]
    files = VALID_DELIVERY | {"accounts": [f"{n}{account}" for n in range(30)]}
    for table, records in files.items():
        (tmp_path / f"{table}.csv").write_bytes(
            "\r\n".join(["header", *records, ""]).encode()
        )

    delivery_df = read_delivery(session, str(tmp_path), 1)
    records = rows_of(delivery_df, "target_table", "record_no", "record_text")
    assert [(table, text) for table, record_no, text in records if record_no != 1] == [
        (table, text) for table in sorted(files) for text in files[table]
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_reads_multiline_records_without_merging_lines_on_unmatched_quotes(
    request, tmp_path, session
):
    multiline_record = '4,Plus,100,"' + 'a ""line""\n\n' * 6000 + '",true'
    files = dict.fromkeys(MODEL_SCHEMAS, []) | {
        "tariffs": [multiline_record, "5,Max,1,text,true"],
        "accounts": ['1,stray"', "2,plain", '3,"quoted"', '4,another"', "5,plain"],
        "payments": ['1,"never closed', "2,plain", "3,plain"],
    }
    for table, records in files.items():
        (tmp_path / f"{table}.csv").write_text("\n".join(["header", *records]))
    records_df = read_delivery(
        request.getfixturevalue(session), str(tmp_path), 1
    ).filter("record_no > 1")
    assert rows_of(records_df, "target_table", "record_text") == in_order(
        (table, record) for table, records in files.items() for record in records
    )
    assert rows_of(cast_records(records_df, ["tariffs"]), "unreadable") == [
        (None,),
        (None,),
    ]


def test_older_delivery_is_accepted_but_does_not_go_live(spark, book, output):
    reload_model_from_csv(spark, book(csv_records=build_delivery(5)), output)
    report_df = reload_model_from_csv(
        spark, book(csv_records=build_delivery(2)), output
    )
    assert set(rows_of(report_df, "accepted", "is_live")) == {(True, False)}
    assert Release(spark, output).notes["live_delivery"] == 5


def test_pricing_records_are_validated_against_their_own_delivery(spark, book):
    [payment] = VALID_DELIVERY["payments"]
    invalid_delivery = build_delivery(
        2,
        payments=[
            payment.replace("0.02,", "0.03,"),
            payment.replace("False", ""),
            payment.replace("2024-01", "2024-02"),
            "unreadable",
        ],
        payment_system_volume_tiers=["1,2,Later,0,,0.5"],
        payment_system_monthly_pricing=[
            *("20,2,2024-03-15,0,3,0.02", "19,2,2024-03-01,5,3,0.02"),
            *(
                "21,2,2024-04-01,0,,0.02",
                "22,2,2024-05-01,0,3,0.01",
                "23,7,2024-01-01,0,3,0.02",
            ),
        ],
    )
    audit_df = delivered_pricing_audit(
        spark, book(csv_records=build_delivery(1) + invalid_delivery)
    )
    metric_columns = [
        "pricing_records",
        "stated_volume",
        "actual_volume",
        "due_tier_id",
    ]
    key_exprs = ["delivery_no", "payment_system_id", "month(pricing_month)"]
    assert rows_of(
        audit_df.selectExpr(
            *key_exprs, *metric_columns, "mismatched_payments", "finding"
        )
    ) == [
        (1, 2, 1, 1, 100, 100, 3, 0, "ok"),
        (2, 2, 1, 1, 100, 200, 3, 1, "wrong_volume"),
        (2, 2, 2, 0, None, 100, 3, 1, "missing"),
        (2, 2, 3, 2, 0, 0, 3, 0, "repeated"),
        (2, 2, 4, 1, 0, 0, 3, 0, "wrong_tier"),
        (2, 2, 5, 1, 0, 0, 3, 0, "wrong_rate"),
        (2, 7, 1, 1, 0, 0, None, 0, "no_tier"),
    ]


def test_pricing_audit_matches_reference_aggregates(spark, damaged):
    pricing_by_key = defaultdict(list)
    payments_by_key = defaultdict(list)
    for record in sorted(
        read_rows(damaged, "csv_records"), key=lambda row: row["record_id"]
    ):
        table = record["target_table"]
        if record["record_no"] == 1 or table not in (
            "payments",
            schemas.MONTHLY_PRICING,
        ):
            continue
        row = parse_record(record["record_text"], table) or {}
        day = row.get("pricing_month") or row.get("created_at")
        if day is None or row["payment_system_id"] is None:
            continue
        group_key = (
            record["delivery_no"],
            row["payment_system_id"],
            date(day.year, day.month, 1),
        )
        if table != "payments":
            pricing_by_key[group_key].append(row)
        elif row["status"] == "succeeded" and row["is_deleted"] is False:
            payments_by_key[group_key].append(row)

    expected = []
    get_pricing = itemgetter("monthly_pricing_id", "provider_cost_rate")
    for group_key in {*pricing_by_key, *payments_by_key}:
        expected_pricing = [
            get_pricing(row)
            for row in pricing_by_key[group_key][:1]
            if None not in get_pricing(row)
        ]
        volume = sum(row["amount"] or 0 for row in payments_by_key[group_key])
        mismatch_count = sum(
            get_pricing(row) not in expected_pricing
            for row in payments_by_key[group_key]
        )
        expected.append(
            (*group_key, len(pricing_by_key[group_key]), volume, mismatch_count)
        )
    audit_df = delivered_pricing_audit(spark, damaged)
    actual = rows_of(
        audit_df, *audit_df.columns[:4], "actual_volume", "mismatched_payments"
    )
    assert actual == in_order(expected)


def test_incomplete_delivery_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="payments.csv"):
        read_delivery(spark, str(tmp_path), 1)


def test_csv_export_round_trips(spark, awkward, output):
    report_df = export_model_csv(spark, awkward, output)
    totals = {table: metrics for table, *metrics in report_df.collect()}
    export_dirs = Release(spark, output).attachments
    for table, source_df in read_model(spark, awkward).items():
        source_rows = read_rows(awkward, table)
        rows = [
            [None if cell == "" else cell for cell in row.values()]
            for row in source_rows
        ]
        assert rows_of(
            read_csv(spark, export_dirs[f"{table}.csv"], source_df.schema)
        ) == in_order(rows)

        cells = [
            cell
            for row in rows
            for cell in zip(MODEL_SCHEMAS[table].values(), row, strict=True)
        ]
        non_null = [(dtype, cell) for dtype, cell in cells if cell is not None]
        assert totals[table] == [
            len(rows),
            len(cells) - len(non_null),
            sum(len(cell) for dtype, cell in non_null if dtype == schemas.TEXT),
            sum(
                cell
                for dtype, cell in non_null
                if dtype in (schemas.MONEY, schemas.PRICE)
            ),
            max(
                (cell for dtype, cell in non_null if dtype == schemas.TIME),
                default=None,
            ),
        ]
    header, first_record, *_ = (
        next(Path(export_dirs["tariffs.csv"]).glob("*.csv")).read_text().split("\n")
    )
    assert split_fields(header) == list(MODEL_SCHEMAS["tariffs"]) and parse_record(
        first_record, "tariffs"
    )


def test_special_characters_round_trip_through_csv(spark, output):
    texts = [
        "".join(chars)
        for n in range(1, 6)
        for chars in product('",\n\r\0\\ a', repeat=n)
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    df = create_literal_table(
        spark, {"id": "BIGINT", "inner": "STRING", "last": "STRING"}, rows
    )
    write_csv(df, output)
    assert set(rows_of(read_csv(spark, output, df.schema))) == set(rows)


def test_read_table_csv_loads_valid_file_and_fails_on_malformed_record(spark, tmp_path):
    table = "tariff_payment_conditions"
    csv_path = tmp_path / "conditions.csv"
    lines = [",".join(get_delivery_schema(table)), *VALID_DELIVERY[table]]
    csv_path.write_text("\n".join(lines))
    expected = (5, 4, 2, Decimal("0.028"), Decimal("0.002"))
    assert rows_of(read_table_csv(spark, str(csv_path), table)) == [expected]

    csv_path.write_text("\n".join([*lines, "6,4,two,0,0"]))
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_table_csv(spark, str(csv_path), table).collect()
