"""DataFrame transformations for payment pricing.

A merchant pays the rate listed for its tariff and the provider, plus its risk surcharge. The
platform pays the provider the tier rate for the month's total volume and keeps the difference.
"""

from pyspark.sql import DataFrame

from tollbook.errors import DataError
from tollbook.functions.columns import (
    with_columns,
    first_matching_label,
    aliased_columns,
    union_all,
)
from tollbook.functions.money import round_to_cents, sum_or_zero
from tollbook.model.rules import UNIQUE_KEYS, IS_VALID_PAYMENT
from tollbook.model.schemas import RATE
from tollbook.operators.counting import find_duplicate_keys
from tollbook.operators.periods import PERIOD_COLUMNS, join_effective_period
from tollbook.operators.skew import lookup_join
from tollbook.operators.tiers import (
    PROVIDER_MONTH_KEY,
    assign_tiers,
    with_pricing_month,
)
from tollbook.sources.scratch import materialize

HAS_USABLE_AMOUNT = "(amount >= 0) IS TRUE"
_STORED_RATE = f"try_cast(client_fee_rate AS {RATE})"

# Reject reasons in priority order; only the first match is reported.
_REJECT_REASONS = {
    "bad_amount": f"NOT {HAS_USABLE_AMOUNT}",
    "no_tier": "monthly_volume IS NOT NULL AND volume_tier_id IS NULL",
    "no_subscription": "tariff_id IS NULL",
    "missing_rate": "client_fee_rate IS NULL OR provider_cost_rate IS NULL",
    "fee_below_cost": "client_fee_rate < provider_cost_rate",
    "rate_too_large": f"{_STORED_RATE} IS NULL",
}


def compute_monthly_pricing(
    attempts: DataFrame, tiers: DataFrame, include_idle: bool = False
) -> DataFrame:
    """Compute the volume, tier and cost rate per provider and month from deduplicated payments.

    A volume with no matching tier is kept, with a null ID, tier and rate. A month whose attempts
    all failed is omitted, unless `include_idle` is set, in which case its volume is 0.
    """
    usable_attempts = with_pricing_month(attempts.filter(HAS_USABLE_AMOUNT))
    monthly_volumes = (
        (usable_attempts if include_idle else usable_attempts.filter(IS_VALID_PAYMENT))
        .groupBy(*PROVIDER_MONTH_KEY)
        .agg(
            *aliased_columns(
                monthly_volume=sum_or_zero(
                    f"sum(amount) FILTER (WHERE {IS_VALID_PAYMENT})"
                )
            )
        )
    )
    pricing_id_expr = "count(tier) OVER (ORDER BY payment_system_id, pricing_month)"
    return assign_tiers(monthly_volumes, tiers).selectExpr(
        f"IF(tier IS NULL, NULL, {pricing_id_expr}) AS monthly_pricing_id",
        *PROVIDER_MONTH_KEY,
        "monthly_volume",
        "tier.volume_tier_id",
        "tier.provider_cost_rate",
    )


def get_listed_rates(conditions: DataFrame) -> DataFrame:
    """Return the `listed_rate` for each tariff and provider, excluding any surcharge."""
    return conditions.selectExpr(
        "tariff_id", "payment_system_id", "client_fee_rate AS listed_rate"
    )


def build_subscription_terms(
    subscriptions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Materialize each period with its tariff and surcharge, so payments join account data once."""
    terms = lookup_join(
        subscriptions.select(*PERIOD_COLUMNS, "tariff_id"),
        profiles.select("account_id", "risk_surcharge_rate"),
        ["account_id"],
        "left",
        spread_by="subscription_id",
    )
    return materialize(terms, "terms")


def attach_client_rate(
    payments: DataFrame, terms: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Add `tariff_id`, `risk_surcharge_rate` and `client_fee_rate`, null where a lookup fails.

    The client rate is an exact sum, with one more digit of precision than a stored rate.
    """
    with_listed_rate = join_effective_period(payments, terms).join(
        get_listed_rates(conditions), ["tariff_id", "payment_system_id"], "left"
    )
    return with_columns(
        with_listed_rate, client_fee_rate="listed_rate + risk_surcharge_rate"
    ).drop("listed_rate")


def attach_cost_rate(payments: DataFrame, provider_months: DataFrame) -> DataFrame:
    """Left join payments to the output of `compute_monthly_pricing`.

    Materialize `provider_months` first so that Spark has size statistics for the join.
    """
    return with_pricing_month(payments).join(
        provider_months, PROVIDER_MONTH_KEY, "left"
    )


def split_fees(rated: DataFrame) -> DataFrame:
    """Add the client, provider and platform fees and the merchant net amount (0 if not valid).

    Each amount is rounded independently as the last step, so they reconcile only to within a cent.
    """
    rate_exprs = {
        "client_fee_amount": "client_fee_rate",
        "payment_system_fee_amount": "provider_cost_rate",
        "platform_fee_amount": "client_fee_rate - provider_cost_rate",
        "merchant_net_amount": "1 - client_fee_rate",
    }
    amount_exprs = {
        column: round_to_cents(f"IF({IS_VALID_PAYMENT}, amount * ({rate}), 0)")
        for column, rate in rate_exprs.items()
    }
    return with_columns(rated, **amount_exprs)


def assess_payments(rated: DataFrame) -> DataFrame:
    """Price payments with client and cost rates attached. The reject `reason` is null on success."""
    return split_fees(
        with_columns(
            rated,
            reason=first_matching_label(_REJECT_REASONS),
            client_fee_rate=_STORED_RATE,
        )
    )


def require_unique_rates(profiles: DataFrame, conditions: DataFrame) -> None:
    """Raise `DataError` if a rate lookup has duplicate keys, which would fan out payment rows."""
    lookups = {
        "account_risk_profiles": profiles,
        "tariff_payment_conditions": conditions,
    }
    duplicate_keys = union_all(
        find_duplicate_keys(df, UNIQUE_KEYS[table]).selectExpr(
            f"'{table}' AS table",
            f"min(to_json(struct({', '.join(UNIQUE_KEYS[table])}))) AS key",
        )
        for table, df in lookups.items()
    )
    for table, key in duplicate_keys.collect():
        if key is not None:
            raise DataError(f"{table} holds more than one rate for {key}")
