"""An analyst's SQL on the loaded tables. Records and hostile values are made up for the tests."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.support.csv_by_hand import parse_record
from tests.support.delivery import build_delivery
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows, write_tables
from tollbook.cli import main
from tollbook.errors import StatementError, StorageError
from tollbook.functions.sql_text import split_statements
from tollbook.model.schemas import MODEL_SCHEMAS, MONTHLY_PRICING
from tollbook.plans.loading.reload import reload_model_from_csv
from tollbook.plans.loading.user_sql import (
    name_tables,
    run_sql,
    run_sql_on_loaded_model,
)
from tollbook.sources.releases import Draft, Release, publishing


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    source = write_tables(folder, csv_records=build_delivery(1))
    reload_model_from_csv(spark, source, str(folder / "book"), no_views=True)
    return str(folder / "book")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;d\", 1 AS `e;``f`",
        r"SELECT 'it\'s;', 'it''s;', '\\', ';'",
        r"SELECT r'\', ';', 1 = 1 OR'\';' = ''",
        "SELECT 1 -- don't; stop\n + 2",
        "SELECT /* a; /* it's nested; */ b; */ 1",
        "SELECT /*+ REPARTITION(1) */ '--;', '/*;'",
    ],
)
def test_split_ignores_semicolons_in_quotes_and_comments(spark, statement):
    script = f"-- first;\n;; {statement};\n/* ; */\nSELECT 2 ; -- the end"
    newline_count = statement.count("\n")
    assert split_statements(script) == [
        (1, 2, statement),
        (2, 4 + newline_count, "SELECT 2"),
    ]
    assert spark.sql(statement).count() == 1


def test_split_keeps_unterminated_comment_as_statement():
    assert split_statements("SELECT 1; /* oh; no") == [
        (1, 1, "SELECT 1"),
        (2, 1, "/* oh; no"),
    ]


def test_example_script_matches_reference_join_of_live_delivery(spark, sample, output):
    result_df = run_sql_on_loaded_model(spark.newSession(), sample, output)
    live_delivery = Release(spark, output).notes["live_delivery"]
    tables = defaultdict(dict)
    for record in read_rows(sample, "csv_records"):
        if record["delivery_no"] == live_delivery and record["record_no"] > 1:
            row = parse_record(record["record_text"], record["target_table"])
            tables[record["target_table"]][next(iter(row.values()))] = row

    def select(table: str, *columns: str) -> list[tuple]:
        return [tuple(map(row.get, columns)) for row in tables[table].values()]

    risk_levels = dict(select("account_risk_profiles", "account_id", "risk_level"))
    rates = select(
        "tariff_payment_conditions", "tariff_id", "payment_system_id", "client_fee_rate"
    )
    periods = select("subscriptions", "account_id", "valid_from", "paid_till")
    requests = Counter(
        select("checkout_requests", "account_id", "requested_payment_system_id")
    )
    expected = []
    for row in tables["payments"].values():
        key, account, provider, tariff, pricing, ts, amount, fee_rate, cost_rate, *_ = (
            row.values()
        )
        tier = tables[MONTHLY_PRICING][pricing]["volume_tier_id"]
        joined_row = (
            *(key, amount, fee_rate - cost_rate),
            *(tables["accounts"][account]["region"], risk_levels.get(account)),
            tables["payment_systems"][provider]["payment_system_name"],
            tables["tariffs"][tariff]["tariff_name"],
            tables["payment_system_volume_tiers"][tier]["tier_name"],
            next(
                (rate for *join_key, rate in rates if join_key == [tariff, provider]),
                None,
            ),
            sum(
                subscriber == account and start <= ts < end
                for subscriber, start, end in periods
            ),
            requests[account, provider],
        )
        expected += (
            [joined_row]
            if row["status"] == "succeeded" and not row["is_deleted"]
            else []
        )
    assert expected and rows_of(result_df) == in_order(expected)


def test_registers_all_model_tables_with_their_schemas_in_new_session(spark, loaded):
    session = spark.newSession()
    name_tables(session, loaded)
    for table, schema in MODEL_SCHEMAS.items():
        assert session.table(table).dtypes == [
            (name, dtype.lower()) for name, dtype in schema.items()
        ]
    assert rows_of(session.sql("SELECT platform_margin_rate FROM payments")) == [
        (Decimal("0.008"),)
    ]
    with pytest.raises(StorageError, match="nothing has been published"):
        name_tables(session, f"{loaded}-misspelt")


def test_rejected_or_interrupted_load_leaves_views_unchanged(
    spark, book, output, monkeypatch
):
    session = spark.newSession()
    query = "SELECT tariff_name FROM tariffs"
    reload_model_from_csv(session, book(csv_records=build_delivery(1)), output)
    reload_model_from_csv(
        session, book(csv_records=build_delivery(2, tariffs=["broken"])), output
    )

    def interrupt(_: Draft) -> None:
        raise InterruptedError

    valid_source = book(csv_records=build_delivery(3, tariffs=["5,Max,1,text,true"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", interrupt)
        reload_model_from_csv(session, valid_source, output)
    assert (
        rows_of(session.sql(query))
        == rows_of(*run_sql(spark, output, query))
        == [("Plus",)]
    )


def test_parameter_binding_prevents_sql_injection(spark, loaded):
    values = [
        "' OR 1 = 1 --",
        "\\",
        "\\' ; DROP VIEW payments; '",
        "${user.name}",
        ":b",
        "a\nb",
    ]
    parameters = {f"v{index}": value for index, value in enumerate(values)} | {
        "b": 1,
        "c": None,
    }
    script = (
        f"SELECT {', '.join(f':{name}' for name in parameters)}, ':b ${{user.name}}'"
    )
    [result_df] = run_sql(spark, loaded, script, parameters=parameters)
    assert rows_of(result_df) == [(*parameters.values(), ":b ${user.name}")]


def test_script_is_pinned_to_one_release_and_isolates_temp_views(
    spark, output, monkeypatch
):
    def publish(num_rows: int) -> None:
        with publishing(spark, output) as release:
            original_write(release, "numbers", spark.range(num_rows))

    def republish_then_write(draft: Draft, name: str, df):
        publish(9)
        return original_write(draft, name, df)

    original_write = Draft.write
    publish(2)
    monkeypatch.setattr(Draft, "write", republish_then_write)
    script = "CREATE TEMP VIEW own AS SELECT 1; SELECT count(*), count(*), max(id) FROM numbers"
    _, counts_df = run_sql(spark, output, script)
    assert counts_df.columns == ["count(1)", "count(1)_2", "max(id)"]
    assert rows_of(counts_df) == [(2, 2, 1)] and not spark.catalog.tableExists("own")


@pytest.mark.parametrize(
    "fault", ["SELEC 1", "TABLE absent", "SELECT id / 0 FROM range(1)"]
)
def test_script_stops_at_first_failing_statement(spark, loaded, output, fault):
    run_sql(spark, loaded, "SELECT 0; SELECT 0; SELECT 0", output)
    with pytest.raises(StatementError, match="statement 2, on line 3"):
        run_sql(
            spark, loaded, f"SELECT amount FROM payments;\n\n{fault}; SELECT 3", output
        )
    release = Release(spark, output)
    assert set(release) == {"statement_1", "statement_log"}
    assert rows_of(release["statement_1"]) == [(100,)]
    log_df = release["statement_log"].selectExpr("statement_no", "error IS NULL")
    assert rows_of(log_df) == [(1, True), (2, False)]


def test_cli_runs_sql_file(loaded, tmp_path, capsys):
    sql_file = tmp_path / "own.sql"
    sql_file.write_text(
        "SELECT sum(amount) FROM payments WHERE status = :status;", "utf-8-sig"
    )
    assert (
        main(
            [
                "sql",
                str(sql_file),
                "--input",
                loaded,
                "--parameters",
                "status=succeeded",
            ]
        )
        == 0
    )
    assert "100.00" in capsys.readouterr().out
    assert main(["sql", str(sql_file), "--input", loaded]) == 1
    assert "statement 1, on line 1" in capsys.readouterr().err
