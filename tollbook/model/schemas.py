"""Explicit schemas for every table. The library never uses schema inference."""

ID = "BIGINT"
TEXT = "STRING"
FLAG = "BOOLEAN"
DATE = "DATE"
TIME = "TIMESTAMP_NTZ"
MONEY = "DECIMAL(18,2)"
PRICE = "DECIMAL(14,2)"
RATE = "DECIMAL(7,6)"
SCORE = "DECIMAL(7,4)"

MONTHLY_PRICING = "payment_system_monthly_pricing"
ACCOUNT_ACTIVITY = "account_activity"

# The ten core model tables. The first column of each is its primary key.
MODEL_SCHEMAS = {
    "accounts": {
        "account_id": ID,
        "email": TEXT,
        "created_at": TIME,
        "region": TEXT,
        "business_segment": TEXT,
        "company_size": TEXT,
        "account_status": TEXT,
        "closed_at": TIME,
        "risk_adjustment": SCORE,
    },
    "payment_systems": {
        "payment_system_id": ID,
        "payment_system_name": TEXT,
        "provider_type": TEXT,
        "base_market_fee_rate": RATE,
        "description": TEXT,
        "benefits": TEXT,
        "is_active": FLAG,
    },
    "payment_system_volume_tiers": {
        "volume_tier_id": ID,
        "payment_system_id": ID,
        "tier_name": TEXT,
        "min_monthly_volume": MONEY,
        "max_monthly_volume": MONEY,
        "provider_cost_rate": RATE,
    },
    "tariffs": {
        "tariff_id": ID,
        "tariff_name": TEXT,
        "monthly_price": PRICE,
        "description": TEXT,
        "is_active": FLAG,
    },
    "tariff_payment_conditions": {
        "condition_id": ID,
        "tariff_id": ID,
        "payment_system_id": ID,
        "client_fee_rate": RATE,
        "discount_from_market_rate": RATE,
    },
    "subscriptions": {
        "subscription_id": ID,
        "account_id": ID,
        "tariff_id": ID,
        "purchased_at": TIME,
        "valid_from": TIME,
        "paid_till": TIME,
        "status": TEXT,
    },
    "account_risk_profiles": {
        "risk_profile_id": ID,
        "account_id": ID,
        "risk_level": TEXT,
        "risk_score": SCORE,
        "chargeback_rate": RATE,
        "refund_rate": RATE,
        "risk_surcharge_rate": RATE,
        "assessed_at": TIME,
    },
    MONTHLY_PRICING: {
        "monthly_pricing_id": ID,
        "payment_system_id": ID,
        "pricing_month": DATE,
        "monthly_volume": MONEY,
        "volume_tier_id": ID,
        "provider_cost_rate": RATE,
    },
    "payments": {
        "payment_id": ID,
        "account_id": ID,
        "payment_system_id": ID,
        "tariff_id": ID,
        "monthly_pricing_id": ID,
        "created_at": TIME,
        "amount": MONEY,
        "client_fee_rate": RATE,
        "provider_cost_rate": RATE,
        "risk_surcharge_rate": RATE,
        "platform_margin_rate": RATE,
        "client_fee_amount": MONEY,
        "payment_system_fee_amount": MONEY,
        "platform_fee_amount": MONEY,
        "merchant_net_amount": MONEY,
        "status": TEXT,
        "is_deleted": FLAG,
    },
    "checkout_requests": {
        "request_id": ID,
        "account_id": ID,
        "requested_payment_system_id": ID,
        "created_at": TIME,
        "status": TEXT,
        "request_reason": TEXT,
    },
}

# Raw external inputs, before they are loaded into the model tables.
INPUT_SCHEMAS = {
    "payment_attempts": {
        "payment_id": ID,
        "account_id": ID,
        "payment_system_id": ID,
        "created_at": TIME,
        "amount": MONEY,
        "status": TEXT,
        "is_deleted": FLAG,
        "updated_at": TIME,
    },
    "rate_offers": {
        "payment_system_id": ID,
        "tier_floors": f"ARRAY<{MONEY}>",
        "cost_rates": f"ARRAY<{RATE}>",
        "client_rates": f"ARRAY<{RATE}>",
    },
    "csv_records": {
        "record_id": ID,
        "delivery_no": "INT",
        "target_table": TEXT,
        "file_name": TEXT,
        "record_no": "INT",
        "record_text": TEXT,
    },
}

# Tables outside the core model. They are not in CSV deliveries and have no declared constraints.
AUXILIARY_SCHEMAS = {
    "payment_disputes": {
        "dispute_id": ID,
        "payment_id": ID,
        "case_type": TEXT,
        "status": TEXT,
        "opened_at": TIME,
        "resolved_at": TIME,
        "disputed_amount": MONEY,
        "recovered_amount": MONEY,
        "dispute_fee": MONEY,
    },
    "operating_expenses": {
        "expense_id": ID,
        "incurred_at": TIME,
        "category": TEXT,
        "amount": MONEY,
    },
    "provider_capacity": {
        "payment_system_id": ID,
        "monthly_capacity": MONEY,
    },
    "account_providers": {
        "account_provider_id": ID,
        "account_id": ID,
        "payment_system_id": ID,
        "enabled_at": TIME,
        "disabled_at": TIME,
    },
}

# Precomputed summaries that downstream jobs read instead of scanning the ledger.
LEDGER_SUMMARY_SCHEMAS = {
    ACCOUNT_ACTIVITY: {
        "payment_system_id": ID,
        "activity_date": DATE,
        "block": ID,
        "members": ID,
    },
}

TABLE_SCHEMAS = (
    MODEL_SCHEMAS | INPUT_SCHEMAS | AUXILIARY_SCHEMAS | LEDGER_SUMMARY_SCHEMAS
)

# The columns a payment has before it is priced.
RAW_PAYMENT_COLUMNS = [
    name for name in INPUT_SCHEMAS["payment_attempts"] if name != "updated_at"
]

# Expressions for generated columns, and defaults for columns that a source may omit.
GENERATED_COLUMNS = {"platform_margin_rate": "client_fee_rate - provider_cost_rate"}
COLUMN_DEFAULTS = {
    "is_active": "true",
    "is_deleted": "false",
    "risk_adjustment": "NULL",
}


def to_ddl(schema: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(MODEL_SCHEMAS[table]))


def get_delivery_schema(table: str) -> dict[str, str]:
    """Return the table's schema in a CSV delivery, in column order."""
    internal_cols = {*GENERATED_COLUMNS, "risk_adjustment"}
    return {
        name: data_type
        for name, data_type in MODEL_SCHEMAS[table].items()
        if name not in internal_cols
    }
