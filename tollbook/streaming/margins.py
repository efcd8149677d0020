"""Month-to-date platform margins and their accrual journal.

The tier a provider reaches applies to its whole month, so one payment or refund can change the
cost of all earlier payments. The state store therefore holds only each payment's volume and fee
contribution. Costs are derived from monthly totals, so a tier change reprocesses no payments.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.money import round_to_cents, total, sum_or_zero
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import DATE, ID, MONEY, TIME
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    with_pricing_month,
)
from tollbook.plans.pricing.steps import HAS_USABLE_AMOUNT
from tollbook.sources.releases import Draft
from tollbook.sources.scratch import materialize, new_scratch_path
from tollbook.sources.tables import Source, read_table
from tollbook.streaming.live_tables import MARGIN_JOURNAL
from tollbook.streaming.runner import (
    StreamOptions,
    maintain_tables,
    read_stream,
    relayed,
)
from tollbook.streaming.totals import (
    compute_signed_contributions,
    attach_current_client_rate,
)

MARGINS = "provider_margins"

_COUNT_COLUMNS = ["successful_payments", "held_payments"]
_AMOUNT_COLUMNS = ["monthly_volume", "total_client_fees"]
_MARGIN_CONTRIBUTION_SCHEMA = {
    "payment_system_id": ID,
    "pricing_month": DATE,
    **dict.fromkeys(_COUNT_COLUMNS, ID),
    **dict.fromkeys(_AMOUNT_COLUMNS, MONEY),
}
# Maps each amount accrued before the current batch to the published column it is read from.
_ACCRUED_COLUMNS = {
    "old_volume": "monthly_volume",
    "old_fees": "total_client_fees",
    "old_cost": "total_provider_cost",
}


def stream_provider_margins(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `provider_margins`: monthly fees, cost and revenue, recomputed on tier changes.

    A valid payment is included unless its amount is null or negative. Its fee is fixed on arrival;
    without a client rate it is held, incurring cost but earning no fee. Monthly cost is volume
    times the tier's rate, rounded once. Cost and revenue are null while no tier matches.

    `margin_journal` attributes each release's revenue change to `client_fees`, the `provider_cost`
    of the change in volume, or a `tier_true_up` of previously accrued volume. The journal is
    append-only, and each month's entries sum to its fees less any cost, to the cent.
    """
    output = output or new_scratch_path(spark, "trial")

    def update_tables(draft: Draft, changes: DataFrame) -> None:
        tiers = read_table(spark, source, "payment_system_volume_tiers")
        monthly_totals = materialize(
            _recompute_monthly_costs(changes, draft.get(MARGINS), tiers), "months"
        )
        draft.write(
            MARGINS,
            monthly_totals.filter("successful_payments > 0").drop(*_ACCRUED_COLUMNS),
        )
        MARGIN_JOURNAL.record(
            draft, _build_journal_entries(monthly_totals, draft.number)
        )

    attempts = read_stream(spark, source, "payment_attempts", pace)
    schema = {"payment_id": ID, "updated_at": TIME} | _MARGIN_CONTRIBUTION_SCHEMA
    with relayed(
        attempts,
        partial(_compute_margin_contributions, source),
        schema,
        f"{output}/priced",
        pace,
    ) as priced:
        changes = compute_signed_contributions(
            priced.rows, "successful_payments > 0", list(_MARGIN_CONTRIBUTION_SCHEMA)
        )
        return maintain_tables(
            changes, output, pace, update_tables, MARGINS, priced.running
        )[MARGINS]


def _compute_margin_contributions(source: Source, batch: DataFrame) -> DataFrame:
    """Compute each payment's provider-month contribution from its latest version in the batch."""
    is_eligible = f"({IS_VALID_PAYMENT} AND {HAS_USABLE_AMOUNT})"
    return with_columns(
        with_pricing_month(attach_current_client_rate(source, batch)),
        successful_payments=f"IF({is_eligible}, 1L, 0L)",
        held_payments="IF(client_fee_rate IS NULL, 1L, 0L)",
        monthly_volume="amount",
        total_client_fees=round_to_cents(
            f"IF({is_eligible}, amount * client_fee_rate, NULL)"
        ),
    )


def _recompute_monthly_costs(
    changes: DataFrame, published: DataFrame | None, tiers: DataFrame
) -> DataFrame:
    """Return each month's updated totals and costs alongside its previously accrued amounts."""
    signed_exprs = {
        name: f"sign * {name}" for name in [*_COUNT_COLUMNS, *_AMOUNT_COLUMNS]
    }
    entries = [
        with_columns(
            changes, **signed_exprs, **dict.fromkeys(_ACCRUED_COLUMNS, total("0"))
        )
    ]
    if published is not None:
        entries.append(with_columns(published, **_ACCRUED_COLUMNS))
    sums = aliased_columns(
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
        **{
            name: sum_or_zero(f"sum({name})")
            for name in [*_AMOUNT_COLUMNS, *_ACCRUED_COLUMNS]
        },
    )
    monthly_totals = union_all(entries).groupBy(*PROVIDER_MONTH_KEY).agg(*sums)
    cost = total("monthly_volume * tier.provider_cost_rate")
    revenue = total(f"total_client_fees - {cost}")
    return assign_tiers(monthly_totals, tiers).select(
        *monthly_totals.columns,
        "tier.volume_tier_id",
        "tier.provider_cost_rate",
        *aliased_columns(
            total_provider_cost=cost, platform_transaction_revenue=revenue
        ),
    )


def _build_journal_entries(monthly_totals: DataFrame, release_no: int) -> DataFrame:
    """Build one entry per nonzero revenue delta. Subtracting rounded totals avoids rounding drift."""
    restated_cost = sum_or_zero("old_volume * provider_cost_rate")
    revenue_deltas = {
        "client_fees": total("total_client_fees - old_fees"),
        "provider_cost": total(f"{restated_cost} - coalesce(total_provider_cost, 0)"),
        "tier_true_up": total(f"old_cost - {restated_cost}"),
    }
    key_columns = ["release_no", *PROVIDER_MONTH_KEY, "volume_tier_id"]
    with_deltas = with_columns(
        monthly_totals, release_no=f"{release_no}L", **revenue_deltas
    )
    return with_deltas.unpivot(
        key_columns, list(revenue_deltas), "entry", "amount"
    ).filter("amount <> 0")
