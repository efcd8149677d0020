"""Running totals that retract the contributions of refunded, deleted or corrected payments.

The state store holds the contribution of each payment's current version. A newer version retracts
exactly that contribution and adds its own, so the cost of a batch is proportional to its size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.money import round_to_cents, total
from tollbook.model.rules import IS_VALID_PAYMENT
from tollbook.model.schemas import ID, MONEY, TIME
from tollbook.operators.skew import lookup_join
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    with_pricing_month,
)
from tollbook.operators.versions import get_latest_versions
from tollbook.plans.pricing.steps import (
    HAS_USABLE_AMOUNT,
    attach_client_rate,
    build_subscription_terms,
)
from tollbook.sources.releases import Draft
from tollbook.sources.scratch import materialize, new_scratch_path
from tollbook.sources.tables import Source, read_table, read_tables
from tollbook.streaming.live_tables import MERCHANT_BALANCES
from tollbook.streaming.runner import (
    StreamOptions,
    maintain_tables,
    read_stream,
    relayed,
)
from tollbook.streaming.state import LATEST_IF_MARKED, compute_signed_changes

_MERCHANT_KEY = ["account_id"]
_BALANCE_COUNT_COLUMNS = ["priced_payments", "held_payments"]

# The fraction of a priced payment's amount that is added to each balance column.
_BALANCE_MULTIPLIERS = {
    "gross_payment_volume": "1",
    "total_client_fees": "client_fee_rate",
    "payout_balance": "1 - client_fee_rate",
}
_BALANCE_CONTRIBUTION_SCHEMA = dict.fromkeys(
    [*_MERCHANT_KEY, *_BALANCE_COUNT_COLUMNS], ID
) | dict.fromkeys(_BALANCE_MULTIPLIERS, MONEY)


def compute_signed_contributions(
    versions: DataFrame, predicate: str, columns: list[str]
) -> DataFrame:
    """Emit `columns` for each current version matching `predicate`, with `sign` -1 once superseded."""
    payload_expr = f"IF({predicate}, struct({', '.join(columns)}), NULL)"
    changes = compute_signed_changes(
        versions, LATEST_IF_MARKED, predicate, payload_expr
    )
    return changes.selectExpr("sign", "inline(outcome)")


def stream_tier_tracker(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `provider_months`: month-to-date volume, tier and volume needed for the next tier."""
    table = "provider_months"

    def update_tables(draft: Draft, changes: DataFrame) -> None:
        entries = [
            with_columns(
                changes, successful_payments="sign", monthly_volume="sign * amount"
            )
        ]
        if table in draft:
            entries.append(draft[table])
        sums = aliased_columns(
            successful_payments="sum(successful_payments)",
            monthly_volume=total("sum(monthly_volume)"),
        )
        volumes = union_all(entries).groupBy(*PROVIDER_MONTH_KEY).agg(*sums)
        tiers = read_table(spark, source, "payment_system_volume_tiers")
        tiered_volumes = assign_tiers(
            volumes.filter("successful_payments > 0"), tiers
        ).selectExpr(
            *volumes.columns,
            "tier.volume_tier_id",
            "tier.provider_cost_rate",
            f"{total('next_tier.min_monthly_volume - monthly_volume')} AS volume_to_next_tier",
        )
        draft.write(table, tiered_volumes)

    attempts = read_stream(spark, source, "payment_attempts", pace).fillna(
        {"is_deleted": False}
    )
    is_eligible = f"{IS_VALID_PAYMENT} AND {HAS_USABLE_AMOUNT}"
    changes = compute_signed_contributions(
        with_pricing_month(attempts), is_eligible, [*PROVIDER_MONTH_KEY, "amount"]
    )
    return maintain_tables(changes, output, pace, update_tables, table)[table]


def stream_merchant_balances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain `merchant_balances`: the amount owed to each merchant, pricing payments on arrival.

    A valid payment that cannot be priced is held, and adds nothing until a later version is priced.
    Versions are priced and staged in the output's `priced` directory before reaching the state
    store, so a refund reverses the amount originally credited even if rates have since changed.
    """
    output = output or new_scratch_path(spark, "trial")
    table = MERCHANT_BALANCES

    def update_tables(draft: Draft, changes: DataFrame) -> None:
        signed_counts = aliased_columns(
            **{name: f"sign * {name}" for name in _BALANCE_COUNT_COLUMNS}
        )
        signed_amounts = aliased_columns(
            **{name: total(f"sign * {name}") for name in _BALANCE_MULTIPLIERS}
        )
        table.record(
            draft,
            table.net(changes.select(*_MERCHANT_KEY, *signed_counts, *signed_amounts)),
        )

    attempts = read_stream(spark, source, "payment_attempts", pace)
    schema = {"payment_id": ID, "updated_at": TIME} | _BALANCE_CONTRIBUTION_SCHEMA
    with relayed(
        attempts,
        partial(_compute_balance_contributions, source),
        schema,
        f"{output}/priced",
        pace,
    ) as priced:
        is_eligible = "account_id IS NOT NULL AND priced_payments + held_payments > 0"
        changes = compute_signed_contributions(
            priced.rows, is_eligible, list(_BALANCE_CONTRIBUTION_SCHEMA)
        )
        return table.read(
            maintain_tables(
                changes, output, pace, update_tables, table.name, priced.running
            )
        )


def attach_current_client_rate(source: Source, batch: DataFrame) -> DataFrame:
    """Join each payment's latest version in the batch to its client rate from the current tables."""
    subscriptions, profiles, conditions = read_tables(
        batch.sparkSession,
        source,
        "subscriptions",
        "account_risk_profiles",
        "tariff_payment_conditions",
    )
    # A batch contains few merchants, so filter first to avoid shuffling other merchants' periods.
    merchants = materialize(batch.select(*_MERCHANT_KEY).distinct(), "merchants")
    terms = build_subscription_terms(
        lookup_join(
            subscriptions,
            merchants,
            _MERCHANT_KEY,
            "left_semi",
            spread_by="subscription_id",
        ),
        profiles.join(merchants, _MERCHANT_KEY, "left_semi"),
    )
    return attach_client_rate(get_latest_versions(batch), terms, conditions)


def _compute_balance_contributions(source: Source, batch: DataFrame) -> DataFrame:
    """Compute each payment's merchant balance contribution from its latest version in the batch."""
    is_priced = (
        f"({IS_VALID_PAYMENT} AND {HAS_USABLE_AMOUNT} AND client_fee_rate IS NOT NULL)"
    )
    scaled_amount_expr = f"IF({is_priced}, amount * ({{}}), 0)".format
    return with_columns(
        attach_current_client_rate(source, batch),
        priced_payments=f"IF({is_priced}, 1L, 0L)",
        held_payments=f"IF({IS_VALID_PAYMENT} AND NOT {is_priced}, 1L, 0L)",
        **{
            name: round_to_cents(scaled_amount_expr(multiplier))
            for name, multiplier in _BALANCE_MULTIPLIERS.items()
        },
    )
