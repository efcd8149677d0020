"""A small synthetic dataset that covers edge cases and invalid data.

Values are drawn from small pools, so ties, zero sums, equal timestamps and boundary values are
common. The data is skewed: one account has a third of the payments, subscriptions and requests.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

_HOT_ACCOUNT = 1
_ACCOUNT_IDS = [-3, 0, *range(1, 25)]
_PROVIDER_IDS = [-1, 1, 2, 3, 4, 5]
_TARIFF_IDS = [0, 2, 3, 7]
_UNKNOWN_ID = 99

_BOUNDARY_TIMESTAMPS = [
    datetime(2021, 11, 30, 12),
    datetime(2022, 1, 1),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 16),
    datetime(2025, 7, 1),
    datetime(2026, 7, 1),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(seconds=3, microseconds=999_999),
    timedelta(minutes=30),
    timedelta(minutes=-20),
    timedelta(hours=24),
]
_AMOUNTS = [
    "-1.00",
    "0",
    "0.01",
    "1.00",
    "1.00",
    "1.01",
    "0.50",
    "10",
    "10",
    "-10",
    "987654321.99",
]
_RATES = [
    "0",
    "0.000001",
    "0.014",
    "0.015005",
    "0.025",
    "0.025",
    "0.025002",
    "-0.01",
    "1",
]
_PRICES = ["0", "0.01", "199.99", "-5", "0"]
_STATUSES = (
    5 * ["succeeded"] + 4 * ["failed"] + ["refunded", "pending", "SUCCEEDED", "failed "]
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except the CSV records."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(_BOUNDARY_TIMESTAMPS) + choice(_TIME_OFFSETS)

    def random_account_id() -> int:
        return (
            _HOT_ACCOUNT
            if rng.random() < 1 / 3
            else choice([*_ACCOUNT_IDS[:-3], _UNKNOWN_ID])
        )

    def random_array(values: list) -> list | None:
        return choice(
            [
                None,
                *([choice([None, *values]) for _ in range(n)] for n in (0, 2, 4, 5, 5)),
            ]
        )

    def random_payment() -> dict:
        if rng.random() < 0.15:
            hot_key_fields = {
                "account_id": _HOT_ACCOUNT,
                "payment_system_id": 1,
                "amount": "10",
            }
            return hot_key_fields | {
                "created_at": _BOUNDARY_TIMESTAMPS[3],
                "status": choice(["failed", *_STATUSES[3:9]]),
            }
        return {
            "account_id": None if rng.random() < 0.05 else random_account_id(),
            "payment_system_id": choice([*_PROVIDER_IDS[:-1], _UNKNOWN_ID]),
            "created_at": random_timestamp(),
            "amount": choice(_AMOUNTS),
            "status": choice(_STATUSES),
            "is_deleted": rng.random() < 0.1,
        }

    def random_booking_fields() -> dict:
        fee_columns = [
            "client_fee_amount",
            "payment_system_fee_amount",
            "platform_fee_amount",
        ]
        rate_columns = ["client_fee_rate", "provider_cost_rate", "risk_surcharge_rate"]
        return {
            "tariff_id": choice([*_TARIFF_IDS[:-1], _UNKNOWN_ID]),
            "platform_margin_rate": choice([None, *_RATES]),
            "merchant_net_amount": choice(["0", "0", "0.98", "1", "-1"]),
            **{
                name: choice(["0", "0", "0", "0.01", "0.02", "0.03", "-0.01"])
                for name in fee_columns
            },
            **{name: choice(_RATES) for name in rate_columns},
        }

    def random_payment_version() -> dict:
        overrides = [
            {},
            {},
            {},
            {"amount": None},
            {"is_deleted": None},
            {"status": "pending"},
        ]
        return random_payment() | choice(overrides)

    versions = {
        (choice([7, *range(480, 700, 2)]), random_timestamp()): random_payment_version()
        for _ in range(350)
    }
    versions |= {(7, random_timestamp()): random_payment_version() for _ in range(150)}
    attempts = [
        {"payment_id": key, "updated_at": ts} | row
        for (key, ts), row in versions.items()
    ]

    # Cover months with zero valid volume and months whose only valid payment has a null account ID.
    sparse_month_payments = [
        {"created_at": "2024-04-02", "amount": "5", "platform_fee_amount": "1"},
        {"created_at": "2024-05-02", "amount": "0", "account_id": None},
        {"created_at": "2024-06-02", "amount": "3", "platform_fee_amount": "0.01"},
        {"created_at": "2020-01-02", "status": "failed"},
    ]
    return {
        "payments": [random_payment() | random_booking_fields() for _ in range(600)]
        + sparse_month_payments,
        "payment_attempts": attempts + rng.choices(attempts, k=60),
        "accounts": [
            {
                "account_id": account_id,
                "email": choice(
                    [
                        None,
                        "",
                        "a@x.example",
                        "A@x.example",
                        "a@x.example ",
                        f"{account_id}",
                    ]
                ),
                "created_at": random_timestamp(),
                "region": choice(
                    [None, ' "North", \\ \r\nEnd ', "\r", "é😀" * 51, "😀" * 100]
                ),
                "business_segment": choice(
                    [None, "", "saas", "travel", "retail", "Retail"]
                ),
                "company_size": choice(
                    [None, "small", "small", "medium", "large", "micro"]
                ),
                "account_status": choice(["active", "active", "churned", "Active"]),
                "closed_at": choice([None, random_timestamp()]),
                "risk_adjustment": choice(
                    [None, "0.03", "-0.9", "0.9", "0.0801", "-0.07"]
                ),
            }
            for account_id in _ACCOUNT_IDS
        ],
        "subscriptions": [
            {
                "account_id": random_account_id(),
                "tariff_id": choice([*_TARIFF_IDS, _UNKNOWN_ID]),
                "purchased_at": random_timestamp(),
                "valid_from": choice(
                    [
                        random_timestamp(),
                        random_timestamp(),
                        random_timestamp(),
                        datetime(1900, 1, 1),
                    ]
                ),
                "paid_till": choice(
                    [
                        random_timestamp(),
                        random_timestamp(),
                        random_timestamp(),
                        datetime(9999, 12, 31),
                    ]
                ),
                "status": choice(["active", "expired", "paused"]),
            }
            for _ in range(150)
        ],
        "account_risk_profiles": [
            {
                "account_id": account_id,
                "risk_level": (
                    "idle"
                    if account_id == _ACCOUNT_IDS[-1]
                    else choice(["low", "high", "High"])
                ),
                "risk_score": choice(["0", "0.1235", "0.5", "1", "1.2", "-0.1"]),
                "chargeback_rate": choice(_RATES),
                "refund_rate": choice(["0", "0.05", "0.1", "-0.01"]),
                "risk_surcharge_rate": choice(["0", "0", "0.0015", "-0.011"]),
                "assessed_at": random_timestamp(),
            }
            for account_id in [*_ACCOUNT_IDS[1:], _UNKNOWN_ID]
        ],
        "checkout_requests": [
            {
                "account_id": random_account_id(),
                "requested_payment_system_id": choice(
                    [1, 1, *_PROVIDER_IDS, _UNKNOWN_ID]
                ),
                "created_at": random_timestamp(),
                "status": choice(["new", "approved", "lost"]),
                "request_reason": choice(["", "x" * 101, 'why,\n"not"']),
            }
            for _ in range(60)
        ],
        "payment_systems": [
            {
                "payment_system_id": provider_id,
                "payment_system_name": f"provider {9 - provider_id}",
                "provider_type": choice(["bank", "bank", "wallet"]),
                "base_market_fee_rate": choice(_RATES),
                "is_active": provider_id != 3,
            }
            for provider_id in _PROVIDER_IDS
        ],
        "payment_system_volume_tiers": [
            {
                "payment_system_id": provider_id,
                "tier_name": f"tier {tier_index}",
                "min_monthly_volume": min_volume,
                "max_monthly_volume": choice(
                    [None, min_volume + 1, min_volume + 10, min_volume + 10, min_volume]
                ),
                "provider_cost_rate": choice(_RATES[:-2]),
            }
            for provider_id in [*_PROVIDER_IDS[1:], _UNKNOWN_ID]
            for tier_index, min_volume in enumerate(
                [0, *rng.choices([-10, 0, 1, 2, 10, 11, 20], k=4)]
            )
        ],
        "tariffs": [
            {
                "tariff_id": tariff_id,
                "tariff_name": f"plan {9 - tariff_id}",
                "monthly_price": price,
                "is_active": tariff_id != 2,
            }
            for tariff_id, price in zip(
                _TARIFF_IDS, rng.sample(_PRICES, len(_TARIFF_IDS)), strict=True
            )
        ],
        "tariff_payment_conditions": [
            {
                "tariff_id": tariff_id,
                "payment_system_id": provider_id,
                "client_fee_rate": choice(_RATES),
                "discount_from_market_rate": choice([*_RATES, Decimal("0.01")]),
            }
            for tariff_id in [*_TARIFF_IDS, _UNKNOWN_ID]
            for provider_id in [*_PROVIDER_IDS, _UNKNOWN_ID]
            if rng.random() < 0.9
        ],
        "rate_offers": [
            {
                "payment_system_id": provider_id,
                "tier_floors": random_array(["0", "0", "1", "10", "20"]),
                "cost_rates": random_array(_RATES),
                "client_rates": random_array(_RATES),
            }
            for provider_id in [*_PROVIDER_IDS[1:], _UNKNOWN_ID]
        ],
        "payment_disputes": [
            {
                "payment_id": choice(
                    [None, 601, rng.randrange(620), rng.randrange(620)]
                ),
                "case_type": choice(["chargeback", "dispute", "fraud", "Fraud"]),
                "status": choice(["open", "won", "lost", "lost", "LOST"]),
                "opened_at": random_timestamp(),
                "resolved_at": choice([None, random_timestamp()]),
                "disputed_amount": choice(_AMOUNTS),
                "recovered_amount": choice([None, *_AMOUNTS]),
                "dispute_fee": choice([None, *_PRICES]),
            }
            for _ in range(300)
        ],
        "provider_capacity": [
            {"monthly_capacity": capacity} for capacity in (None, "0", "5", "20")
        ],
        "account_providers": [
            {
                "account_id": random_account_id(),
                "payment_system_id": choice([*_PROVIDER_IDS, _UNKNOWN_ID]),
                "enabled_at": random_timestamp(),
                "disabled_at": choice([None, random_timestamp()]),
            }
            for _ in range(300)
        ],
    }
