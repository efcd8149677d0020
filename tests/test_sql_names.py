import pytest

from tests.support.results import rows_of
from tollbook.catalog import REPORTS
from tollbook.cli import main
from tollbook.errors import StatementError
from tollbook.plans.loading.user_sql import name_tables, run_sql
from tollbook.sources.releases import Release, publishing
from tollbook.sources.tables import read_table


@pytest.fixture(scope="module")
def ledger(spark, awkward, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    with publishing(spark, folder) as release:
        release.write("payments", read_table(spark, awkward, "payments"))
    return folder


def test_sql_functions_match_monthly_kpis_report(spark, ledger):
    script = """
        SELECT month_of(created_at), share_pct(count_if(is_valid), count(*)),
               weighted_rate_pct(sum(IF(is_valid, platform_fee_amount, NULL)),
                                 sum(IF(is_valid, amount, NULL)))
        FROM (SELECT *, is_valid_payment(status, is_deleted) AS is_valid FROM payments)
        GROUP BY 1;
        SELECT payment_month, success_rate_pct, weighted_platform_margin_rate_pct FROM Monthly_KPIs
    """
    query_rows, report_rows = map(
        rows_of, run_sql(spark, ledger, script, reports=REPORTS)
    )
    assert query_rows == report_rows != []


def test_sql_function_does_not_block_predicate_pushdown(spark, ledger, capsys):
    name_tables(session := spark.newSession(), ledger)
    session.sql("SELECT 1 FROM payments WHERE is_valid_payment(status, false)").explain(
        "formatted"
    )
    assert "EqualTo(status,succeeded)" in capsys.readouterr().out


def test_report_is_built_once_and_only_when_referenced(spark, ledger):
    built_reports = []

    def make_report(name: str):
        return lambda session, source: built_reports.append(name) or session.range(1)

    script = """
        WITH hidden AS (SELECT 'unread' AS unread) SELECT * FROM hidden;
        SELECT count(*) > 1 FROM payments;
        SELECT * FROM one WHERE id IN (SELECT id FROM other);
        SELECT id + :step FROM one
    """
    reports = {
        name: make_report(name)
        for name in ("hidden", "unread", "payments", "one", "other")
    }
    results = run_sql(spark, ledger, script, parameters={"step": 4}, reports=reports)
    assert list(map(rows_of, results)) == [[("unread",)], [(True,)], [(0,)], [(4,)]]
    assert sorted(built_reports) == ["one", "other"] and not spark.catalog.tableExists(
        "one"
    )


@pytest.mark.parametrize(
    ("name", "reason"),
    [("duplicate_emails", "no table accounts"), ("price_payments", "NOT_FOUND")],
)
def test_querying_publishing_job_or_report_with_missing_table_fails(
    spark, ledger, output, name, reason
):
    with pytest.raises(StatementError, match=f"statement 2.*{reason}"):
        run_sql(
            spark, ledger, f"SELECT 1; SELECT * FROM {name}", output, reports=REPORTS
        )
    assert set(Release(spark, output)) == {"statement_1", "statement_log"}


def test_cli_exposes_reports_as_views(spark, ledger, tmp_path, output, caplog):
    (tmp_path / "active.sql").write_text("SELECT * FROM active_accounts")
    assert (
        main(
            ["sql", str(tmp_path / "active.sql"), "--input", ledger, "--output", output]
        )
        == 0
    )
    assert "NOT_FOUND" not in caplog.text
    expected_df = REPORTS["active_accounts"](spark, Release(spark, ledger))
    assert rows_of(Release(spark, output)["statement_1"]) == rows_of(expected_df)
