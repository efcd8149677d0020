"""KPI packs: groups of reports that are published together."""

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import aliased_columns
from tollbook.functions.money import TOTAL_TYPE, total
from tollbook.plans.providers.tier_reports import provider_tier_history
from tollbook.plans.quality.audits import table_row_counts
from tollbook.plans.quality.reconciliation import (
    formula_reconciliation,
    surcharge_reconciliation,
)
from tollbook.plans.reports import customers, monthly, overview, providers, tariffs
from tollbook.plans.reports.summaries import with_shared_totals
from tollbook.session import run_concurrently
from tollbook.sources.releases import Draft, publishing
from tollbook.sources.tables import Source, create_literal_table, read_model

REPORT_PACKS = {
    "overview": [
        table_row_counts,
        overview.status_distribution,
        overview.headline_kpis,
        formula_reconciliation,
        surcharge_reconciliation,
    ],
    "monthly": [monthly.monthly_kpis, monthly.monthly_status_mix],
    "providers": [
        providers.provider_kpis,
        provider_tier_history,
        providers.provider_volume_share,
    ],
    "tariffs": [
        tariffs.tariff_kpis,
        tariffs.tariff_provider_matrix,
        tariffs.latest_tariff_distribution,
    ],
    "customers": [
        customers.risk_level_kpis,
        customers.top_customers_by_revenue,
        customers.segment_size_mix,
    ],
}

# Reports that cover all valid volume. The others exclude unmatched keys or small accounts.
_REPORTS_WITH_TOTAL_VOLUME = {"headline_kpis", "monthly_kpis"}
_VOLUME_COLUMN = "gross_payment_volume"


def publish_kpi_packs(
    spark: SparkSession, source: Source, output: str | None = None, *, pack: str = "all"
) -> DataFrame:
    """Publish one or all KPI packs from a single source snapshot and return a write summary.

    Nothing is published if a report fails or total volume differs between full-ledger reports.
    """
    if pack != "all" and pack not in REPORT_PACKS:
        raise ValueError(
            f"unknown pack {pack!r}; choose 'all' or one of {', '.join(REPORT_PACKS)}"
        )
    pack_by_report = {
        report: name
        for name in REPORT_PACKS
        if pack in ("all", name)
        for report in REPORT_PACKS[name]
    }
    with publishing(spark, output) as release:
        tables = read_model(spark, source)
        if pack == "all":
            tables = with_shared_totals(tables)
        metrics_by_report = run_concurrently(
            spark,
            lambda report: _write_report(
                release, report.__name__, report(spark, tables)
            ),
            pack_by_report,
        )
        summary_rows = [
            (pack_by_report[report], report.__name__, *metrics)
            for report, metrics in metrics_by_report.items()
        ]
        volumes = {
            name: volume
            for _, name, _, volume in summary_rows
            if name in _REPORTS_WITH_TOTAL_VOLUME
        }
        if len(set(volumes.values())) > 1:
            raise DataError(f"reports disagree on the payment volume: {volumes}")

    schema = {
        "pack": "STRING",
        "report": "STRING",
        "row_count": "BIGINT",
        "volume_total": TOTAL_TYPE,
    }
    return create_literal_table(spark, schema, summary_rows)


def _write_report(
    release: Draft, name: str, report: DataFrame
) -> tuple[int, Decimal | None]:
    """Write a report and return the row count and total volume observed during the write."""
    volume_expr = (
        f"sum({_VOLUME_COLUMN})" if _VOLUME_COLUMN in report.columns else "NULL"
    )
    observation = Observation()
    release.write(
        name,
        report.observe(
            observation, *aliased_columns(rows="count(*)", volume=total(volume_expr))
        ),
    )
    return observation.get["rows"], observation.get["volume"]
