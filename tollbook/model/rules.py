"""Table constraints. File storage cannot enforce them, so the loader and audits validate them.

A row rule is a SQL predicate that valid rows satisfy. A rule that evaluates to null passes.
"""

from typing import NamedTuple

from tollbook.model.schemas import (
    GENERATED_COLUMNS,
    MODEL_SCHEMAS,
    MONEY,
    MONTHLY_PRICING,
    PRICE,
    RATE,
    get_delivery_schema,
    primary_key,
)

# Only valid payments transfer funds, so nearly every metric filters on this.
IS_VALID_PAYMENT = "(status = 'succeeded' AND NOT is_deleted)"

HAS_ZERO_FEES_AND_NET = (
    "(client_fee_amount = 0 AND payment_system_fee_amount = 0"
    " AND platform_fee_amount = 0 AND merchant_net_amount = 0)"
)

OPTIONAL_COLUMNS = {
    "closed_at",
    "max_monthly_volume",
    "platform_margin_rate",
    "risk_adjustment",
}

# Maximum string lengths, in code points.
MAX_LENGTHS = {
    "email": 255,
    "region": 100,
    "payment_system_name": 100,
    "request_reason": 100,
    "business_segment": 50,
    "provider_type": 50,
    "tier_name": 50,
    "tariff_name": 50,
    "status": 30,
    "company_size": 20,
    "account_status": 20,
    "risk_level": 20,
}

UNIQUE_KEYS = {
    "accounts": ["email"],
    "payment_systems": ["payment_system_name"],
    "payment_system_volume_tiers": ["payment_system_id", "tier_name"],
    "tariffs": ["tariff_name"],
    "tariff_payment_conditions": ["tariff_id", "payment_system_id"],
    "account_risk_profiles": ["account_id"],
    MONTHLY_PRICING: ["payment_system_id", "pricing_month"],
}

_BUSINESS_RULES = {
    "accounts": {
        "company_size": "company_size IN ('small', 'medium', 'large')",
        "account_status": "account_status = IF(closed_at IS NULL, 'active', 'churned')",
        "closed_after_created": "closed_at > created_at",
    },
    "payment_system_volume_tiers": {
        "band_not_empty": "max_monthly_volume > min_monthly_volume",
    },
    "subscriptions": {
        "status": "status IN ('active', 'expired', 'cancelled')",
        "dates_in_order": "purchased_at <= valid_from AND valid_from < paid_till",
    },
    "account_risk_profiles": {
        "risk_level": "risk_level IN ('low', 'medium', 'high')",
        "risk_score": "risk_score >= 0 AND risk_score <= 1",
    },
    "payments": {
        "status": "status IN ('succeeded', 'failed', 'refunded', 'pending')",
        "rate_covers_cost": "client_fee_rate >= provider_cost_rate",
        "fee_covers_cost": "client_fee_amount >= payment_system_fee_amount",
        "fee_split": (
            "abs(payment_system_fee_amount + platform_fee_amount - client_fee_amount) <= 0.01"
        ),
        "zero_unless_valid": f"{IS_VALID_PAYMENT} OR {HAS_ZERO_FEES_AND_NET}",
    },
    "checkout_requests": {
        "status": "status IN ('new', 'in_progress', 'approved', 'rejected')",
    },
}

_PARENT_TABLES = {primary_key(table): table for table in MODEL_SCHEMAS} | {
    "requested_payment_system_id": "payment_systems"
}


class ForeignKey(NamedTuple):
    """A column that references the parent table's primary key."""

    column: str
    parent: str


def required_rules(table: str) -> dict[str, str]:
    """Return a NOT NULL rule for each required column."""
    return {
        name: f"{name} IS NOT NULL"
        for name in MODEL_SCHEMAS[table]
        if name not in OPTIONAL_COLUMNS
    }


def length_rules(table: str) -> dict[str, str]:
    """Return a rule for each string column that has a maximum length."""
    bounded_cols = [name for name in MODEL_SCHEMAS[table] if name in MAX_LENGTHS]
    return {name: f"length({name}) <= {MAX_LENGTHS[name]}" for name in bounded_cols}


def value_rules(table: str) -> dict[str, str]:
    """Return range checks (rates in [0, 1), amounts >= 0) and the table's business rules."""
    rules = {}
    for name, data_type in get_delivery_schema(table).items():
        if data_type == RATE:
            rules[name] = f"{name} >= 0 AND {name} < 1"
        elif data_type in (MONEY, PRICE) and name != "max_monthly_volume":
            rules[name] = f"{name} >= 0"
    return rules | _BUSINESS_RULES.get(table, {})


def row_rules(table: str) -> dict[str, dict[str, str]]:
    """Return all row-level rules, keyed by rule type and then by name."""
    return {
        "required": required_rules(table),
        "length": length_rules(table),
        "value": value_rules(table),
    }


def breaks(rule: str) -> str:
    """Return a SQL predicate that is true when `rule` is false. Null is not a violation."""
    return f"(({rule}) IS FALSE)"


def keys(table: str) -> dict[str, list[str]]:
    """Return the columns of the table's primary key and of its unique key, if any."""
    unique_keys = {"unique_key": UNIQUE_KEYS[table]} if table in UNIQUE_KEYS else {}
    return {"primary_key": [primary_key(table)]} | unique_keys


def foreign_keys(table: str) -> list[ForeignKey]:
    """Return the table's foreign keys, matching non-primary-key columns to parents by name."""
    _, *non_pk_cols = MODEL_SCHEMAS[table]
    return [
        ForeignKey(name, _PARENT_TABLES[name])
        for name in non_pk_cols
        if name in _PARENT_TABLES
    ]


# Stored values are rounded independently, so they may disagree in the last decimal place.
MONEY_TOLERANCE = "0.01"
RATE_TOLERANCE = "0.000001"

_NET_ERROR = "abs(merchant_net_amount + client_fee_amount - amount)"
_MARGIN_ERROR = (
    f"abs({GENERATED_COLUMNS['platform_margin_rate']} - platform_margin_rate)"
)

# Predicates that flag payments inconsistent with the pricing formulas.
CONSISTENCY_CHECKS = {
    "invalid_fee_split_rows": breaks(value_rules("payments")["fee_split"]),
    "invalid_merchant_net_rows": f"{IS_VALID_PAYMENT} AND {_NET_ERROR} > {MONEY_TOLERANCE}",
    "invalid_margin_rate_rows": f"{_MARGIN_ERROR} > {RATE_TOLERANCE}",
    "non_successful_rows_with_money": f"NOT {IS_VALID_PAYMENT} AND NOT {HAS_ZERO_FEES_AND_NET}",
}
