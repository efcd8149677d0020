"""Pricing job, run standalone or as the first stage of the price/export/load/report pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError
from tollbook.functions.columns import union_all
from tollbook.model.schemas import (
    MODEL_SCHEMAS,
    MONTHLY_PRICING,
    RAW_PAYMENT_COLUMNS,
    get_delivery_schema,
)
from tollbook.operators.measures import FEE_COLUMNS, select_measures, with_payment_month
from tollbook.operators.versions import get_latest_versions
from tollbook.plans.pricing.steps import (
    assess_payments,
    attach_client_rate,
    attach_cost_rate,
    compute_monthly_pricing,
    require_unique_rates,
    build_subscription_terms,
)
from tollbook.plans.reports.summaries import summarize_ledger
from tollbook.session import run_concurrently, run_steps_concurrently
from tollbook.sources.csv_files import read_table_csv, write_csv
from tollbook.sources.partitions import write_book_table
from tollbook.sources.releases import Draft, publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.tables import Source, read_tables, with_generated_columns

PRICED_COLUMNS = list(get_delivery_schema("payments"))
REJECTS_TABLE = "pricing_rejects"
UNTIERED_MONTHS_TABLE = "months_without_tier"

_HAS_VALID_PRICING = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in PRICED_COLUMNS),
        "client_fee_rate >= provider_cost_rate",
        "platform_fee_amount >= 0",
    ]
)


def monthly_pricing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    include_idle: bool = False,
) -> DataFrame:
    """Compute and publish each provider's monthly volume, volume tier and cost rate from the feed.

    Volumes that match no tier are published to `months_without_tier`.
    """
    feed, tiers = read_tables(
        spark, source, "payment_attempts", "payment_system_volume_tiers"
    )
    with publishing(spark, output) as release:
        _write_months(
            release,
            compute_monthly_pricing(get_latest_versions(feed), tiers, include_idle),
        )
    return release[MONTHLY_PRICING]


def pricing_rejects(
    spark: SparkSession, source: Source, *, include_idle: bool = False
) -> DataFrame:
    """Return the id and rejection reason of each payment in the feed that cannot be priced."""
    _, assessed_payments = _assess_feed(spark, source, include_idle)
    return assessed_payments.filter("reason IS NOT NULL").select("payment_id", "reason")


def price_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
    include_idle: bool = False,
) -> DataFrame:
    """Price the feed and publish each payment with its tariff, rates, and fee and net amounts.

    The monthly pricing table is published in the same release. Payments that cannot be priced go to
    `pricing_rejects`; with `strict` they raise `DataError` instead, and nothing is published.
    `include_idle` prices a month without valid payments at the tier for a volume of 0.
    """
    with publishing(spark, output) as release:
        _write_priced_tables(release, source, strict, include_idle)
    return release["payments"].selectExpr(*PRICED_COLUMNS)


def price_load_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Price the feed, export it as CSV, load those files and report the monthly economics.

    The files and the loaded tables are published together, and only if every stage succeeds and
    the loaded row counts and fee totals reconcile with the exported data.
    """
    with publishing(spark, output) as release:
        _write_priced_tables(release, source, strict, include_idle=False)
        run_concurrently(
            spark,
            lambda table: _export_and_load(release, table),
            ["payments", MONTHLY_PRICING],
        )
        report = select_measures(
            summarize_ledger(spark, release, ["payment_month"], all_attempts=True),
            "payment_month",
            "all_attempts",
            "successful_payments",
            "transacting_accounts",
            "gross_payment_volume",
            *FEE_COLUMNS,
            "merchant_net_volume",
            "weighted_platform_margin_rate_pct",
        )
        return release.write("monthly_economics", report).orderBy("payment_month")


def _assess_feed(
    spark: SparkSession, source: Source, include_idle: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the monthly pricing per provider and the assessed payments for the feed.

    Pricing takes two passes, since a month's rate depends on all its payments. Their shared input
    is materialized so that the feed is deduplicated to its latest versions only once.
    """
    feed, tiers, subscriptions, profiles, conditions = read_tables(
        spark,
        source,
        "payment_attempts",
        "payment_system_volume_tiers",
        "subscriptions",
        "account_risk_profiles",
        "tariff_payment_conditions",
    )
    attempts, terms, _ = run_steps_concurrently(
        spark,
        lambda: materialize(
            get_latest_versions(feed).select(*RAW_PAYMENT_COLUMNS), "attempts"
        ),
        lambda: build_subscription_terms(subscriptions, profiles),
        lambda: require_unique_rates(profiles, conditions),
    )
    months, rated_attempts = run_steps_concurrently(
        spark,
        lambda: materialize(
            compute_monthly_pricing(attempts, tiers, include_idle), "months"
        ),
        lambda: attach_client_rate(attempts, terms, conditions),
    )
    return months, assess_payments(attach_cost_rate(rated_attempts, months))


def _write_priced_tables(
    release: Draft, source: Source, strict: bool, include_idle: bool
) -> None:
    months, assessed_payments = _assess_feed(release.spark, source, include_idle)
    _write_months(release, months)
    # Validate each row during the write to avoid an extra pass over the data.
    route_expr = f"""
        CASE
            WHEN reason IS NOT NULL THEN '{REJECTS_TABLE}'
            WHEN {_HAS_VALID_PRICING} THEN 'payments'
            ELSE raise_error(concat('priced payment ', payment_id, ' fails validation'))
        END"""
    payments = with_generated_columns(assessed_payments, "payments").selectExpr(
        *MODEL_SCHEMAS["payments"], "reason"
    )
    columns_by_table = {
        "payments": list(MODEL_SCHEMAS["payments"]),
        REJECTS_TABLE: [*RAW_PAYMENT_COLUMNS, "reason"],
    }
    rebalanced_payments = with_payment_month(payments).hint(
        "rebalance", "payment_month"
    )
    release.write_routed(
        rebalanced_payments, route_expr, columns_by_table, by="payment_month"
    )
    if strict:
        reject_counts = dict(release[REJECTS_TABLE].groupBy("reason").count().collect())
        if reject_counts:
            raise DataError(f"payments cannot be priced: {reject_counts}")


def _write_months(release: Draft, months: DataFrame) -> None:
    route_expr = (
        f"IF(volume_tier_id IS NULL, '{UNTIERED_MONTHS_TABLE}', '{MONTHLY_PRICING}')"
    )
    untiered_cols = ["payment_system_id", "pricing_month", "monthly_volume"]
    release.write_routed(
        months,
        route_expr,
        {MONTHLY_PRICING: months.columns, UNTIERED_MONTHS_TABLE: untiered_cols},
    )


def _export_and_load(release: Draft, table: str) -> None:
    priced_df = release[table]
    csv_path = release.attach(f"{table}.csv")
    write_csv(priced_df.selectExpr(*get_delivery_schema(table)), csv_path)
    loaded_df = write_book_table(
        release, table, read_table_csv(release.spark, csv_path, table)
    )

    amount_cols = [
        name for name in priced_df.columns if name.endswith(("amount", "volume"))
    ]
    total_exprs = [
        "count(*) AS row_count",
        *(f"sum({name}) AS {name}" for name in amount_cols),
    ]
    before, after = union_all(
        df.selectExpr(*total_exprs) for df in (priced_df, loaded_df)
    ).collect()
    if before != after:
        raise DataError(
            f"{table} changed between export and load: {before} became {after}"
        )
