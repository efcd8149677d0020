"""Registry of jobs and reports by category, with the reference SQL for their results."""

from collections.abc import Callable
from importlib import resources
from inspect import signature

from pyspark.sql import DataFrame

from tollbook.plans.learning import (
    churn,
    clusters,
    failures,
    forecast,
    observed_risk,
    scorecard,
    sketches,
)
from tollbook.plans.ledger import booking, by_account, publication, restatement, upserts
from tollbook.plans.loading import export, pricing_audit, reload, typed_loads, user_sql
from tollbook.plans.merchants import (
    activity,
    advice,
    lifecycle,
    retention,
    risk_monitoring,
    samples,
    statements,
    survival,
)
from tollbook.plans.pricing import rate_cards, risk_scoring, run
from tollbook.plans.providers import (
    backup,
    costing,
    month_close,
    reliability,
    rerouting,
    tier_reports,
    top_ups,
)
from tollbook.plans.quality import audits, constraints, gate, reconciliation
from tollbook.plans.reports import (
    customers,
    dashboard,
    monthly,
    overview,
    packs,
    providers,
    tariffs,
)
from tollbook.plans.revenue import changes, drivers, losses, profit, subscriptions
from tollbook.streaming import margins, monitors, sightings, stuck_payments, totals

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "Pricing": [
        run.price_payments,
        run.monthly_pricing,
        run.pricing_rejects,
        run.price_load_and_report,
        rate_cards.expand_volume_tiers,
        rate_cards.expand_tariff_conditions,
        risk_scoring.score_risk_profiles,
    ],
    "Ledger upkeep": [
        upserts.merge_attempts_into_ledger,
        upserts.append_payments_with_ids,
        restatement.restate_touched_months,
        booking.book_feed_into_ledger,
        publication.publish_checked_ledger,
        by_account.publish_account_ledger,
        gate.publish_gated_book,
        activity.publish_account_activity,
    ],
    "CSV loading and export": [
        reload.reload_model_from_csv,
        user_sql.run_sql_on_loaded_model,
        typed_loads.load_payments_csv,
        typed_loads.load_accounts_csv,
        typed_loads.key_violations,
        pricing_audit.delivered_pricing_audit,
        export.export_model_csv,
    ],
    "Data quality": [
        audits.table_row_counts,
        audits.data_quality_audit,
        audits.account_null_profile,
        audits.payment_sanity,
        audits.payments_without_account,
        audits.subscriptions_without_account,
        audits.subscriptions_without_tariff,
        audits.invalid_subscription_dates,
        audits.duplicate_emails,
        audits.dataset_expectations,
        constraints.stored_key_violations,
        constraints.foreign_key_violations,
        constraints.payment_check_violations,
        constraints.dimension_check_violations,
        reconciliation.formula_reconciliation,
        reconciliation.surcharge_reconciliation,
        reconciliation.fee_allocation_totals,
        reconciliation.booked_fee_audit,
        reconciliation.subscription_gaps_and_overlaps,
    ],
    "KPI reports": [
        overview.headline_kpis,
        overview.status_distribution,
        monthly.monthly_kpis,
        monthly.monthly_status_mix,
        monthly.revenue_by_month,
        providers.provider_kpis,
        providers.provider_volume_share,
        providers.revenue_by_provider,
        providers.provider_revenue_all_attempts,
        tariffs.tariff_kpis,
        tariffs.tariff_provider_matrix,
        tariffs.latest_tariff_distribution,
        customers.account_main_provider,
        customers.top_clients_by_volume,
        customers.top_customers_by_revenue,
        customers.segment_size_mix,
        customers.risk_level_kpis,
        dashboard.dashboard_cube,
        packs.publish_kpi_packs,
    ],
    "Revenue": [
        changes.monthly_driver_tree,
        changes.revenue_bridge,
        drivers.revenue_driver_attribution,
        changes.provider_margin_attribution,
        subscriptions.total_platform_revenue,
        subscriptions.subscription_revenue_movements,
        profit.platform_profit_and_loss,
        profit.actual_profit_and_loss,
        losses.risk_loss_development,
    ],
    "Providers": [
        tier_reports.provider_tier_history,
        tier_reports.tier_distribution,
        tier_reports.tier_changes,
        tier_reports.tier_headroom,
        month_close.tier_crossings,
        month_close.provider_invoices,
        costing.graduated_provider_cost,
        costing.provider_cost_true_up,
        costing.rate_offer_what_if,
        reliability.provider_failure_streaks,
        reliability.failover_recovery,
        backup.provider_loss_impact,
        top_ups.tier_top_up_moves,
        rerouting.tier_aware_rerouting,
        rerouting.rerouting_gains,
    ],
    "Merchants": [
        statements.merchant_monthly_statements,
        advice.alternative_providers,
        advice.checkout_request_adoption,
        advice.tariff_break_even,
        advice.tariff_recommendation,
        advice.provider_recommendation,
        risk_monitoring.risk_surcharge_coverage,
        risk_monitoring.refund_rate_monitor,
        retention.cohort_retention,
        retention.monthly_account_churn,
        activity.active_accounts,
        activity.provider_merchant_flows,
        lifecycle.split_account_periods,
        lifecycle.tariff_transitions,
        lifecycle.tariff_mix_projection,
        survival.tariff_survival,
        survival.tariff_stay_lengths,
        samples.sample_accounts,
        samples.weighted_account_sample,
    ],
    "Estimates and models": [
        sketches.approx_active_accounts,
        sketches.approx_amount_quantiles,
        forecast.month_end_volume_forecast,
        churn.churn_prediction,
        failures.payment_failure_model,
        failures.success_routing_advice,
        scorecard.fit_risk_scorecard,
        observed_risk.reprice_observed_risk,
        clusters.merchant_behaviour_clusters,
    ],
    "Streams": [
        monitors.stream_payment_status,
        monitors.stream_monthly_kpis,
        monitors.stream_provider_health,
        sightings.stream_account_activity,
        totals.stream_tier_tracker,
        totals.stream_merchant_balances,
        margins.stream_provider_margins,
        stuck_payments.stream_stuck_pending,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}

# Reports are jobs that publish no output themselves, so they can be queried like tables.
REPORTS = {
    name: job for name, job in JOBS.items() if "output" not in signature(job).parameters
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job with default options, or None if it has none.

    These queries are not written to scale. They document the expected results, and the tests
    compare job output against them.
    """
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
