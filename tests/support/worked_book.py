"""An example dataset small enough to calculate every expected report by hand."""

import shlex

from tollbook.model.schemas import TABLE_SCHEMAS


def parse_cells(text: str) -> list[list[str | None]]:
    """Split each line into cell values, treating `-` as null."""
    lines = map(shlex.split, text.strip().splitlines())
    return [[None if cell == "-" else cell for cell in line] for line in lines]


def table(text: str) -> list[dict]:
    """Parse a whitespace-delimited table with a header line into row dicts."""
    columns, *rows = parse_cells(text)
    booleans = {"true": True, "false": False}
    return [
        dict(zip(columns, (booleans.get(cell, cell) for cell in row), strict=True))
        for row in rows
    ]


def parse_positional_rows(table_name: str, text: str) -> list[dict]:
    """Parse headerless rows in schema order, omitting the row ID, pricing ID and margin rate."""
    _, *columns = TABLE_SCHEMAS[table_name]
    header = (
        name
        for name in columns
        if name not in ("monthly_pricing_id", "platform_margin_rate")
    )
    return table(" ".join(header) + text)


EXAMPLE_TABLES = {
    "payments": parse_positional_rows(
        "payments",
        """
        1 1 1 2024-01-05  400.00  0.030 0.020 0      12.00  8.00 4.00 388.00  succeeded false
        2 1 2 2024-01-10  600.00  0.030 0.020 0.005  18.00 12.00 6.00 582.00  succeeded false
        2 1 2 2024-01-20   50.00  0.030 0.020 0.005   0     0    0      0     failed    false
        1 1 2 2024-02-03  900.00  0.025 0.020 0      22.50 18.00 4.50 877.50  succeeded false
        1 2 2 2024-02-04  100.50  0.024 0.018 0       2.41  1.81 0.60  98.09  succeeded false
        2 2 2 2024-02-05   70.00  0.029 0.018 0.005   0     0    0      0     succeeded true
        1 1 2 2024-03-01   30.00  0.025 0.020 0       0     0    0      0     refunded  false
    """,
    ),
    "payment_attempts": table("""
        payment_id account_id payment_system_id created_at amount status    updated_at
        8          1          1                 2024-02-10 100    pending   2024-02-10
        8          1          1                 2024-02-10 100    succeeded 2024-02-11
        8          1          1                 2024-02-10 100    succeeded 2024-02-11
        2          2          1                 2024-01-10 600    refunded  2024-02-12
        9          3          2                 2024-02-10 10     succeeded 2024-02-10
        5          1          2                 2024-02-04 -      succeeded 2024-02-13
    """),
    "accounts": table("""
        email created_at region business_segment company_size account_status closed_at
        a@x   2023-12-01 North  retail           small        active         -
        a@x   2024-01-01 -      travel           large        churned        2024-03-10
        c@x   2024-02-01 South  retail           small        active         -
    """),
    "subscriptions": table("""
        account_id tariff_id purchased_at valid_from paid_till  status
        1          1         2024-01-01   2024-01-01 2024-02-01 expired
        1          2         2024-01-01   2024-02-01 2024-04-01 active
        2          2         2024-01-01   2024-01-01 2024-03-10 expired
    """),
    "account_risk_profiles": table("""
        account_id risk_level risk_score chargeback_rate refund_rate risk_surcharge_rate
        1          low        0.1        0.001           0.02        0
        2          high       0.7        0.010           0.05        0.005
        3          low        0.2        0.002           0.03        0
    """),
    "payment_systems": table("""
        payment_system_name provider_type base_market_fee_rate
        Alpha               bank          0.030
        Beta                bank          0.028
        Gamma               wallet        0.040
    """),
    "payment_system_volume_tiers": table("""
        payment_system_id tier_name min_monthly_volume max_monthly_volume provider_cost_rate
        1                 Low       0                  1000               0.020
        1                 High      1000               -                  0.015
        2                 Flat      0                  -                  0.018
    """),
    "tariffs": table("""
        tariff_name monthly_price is_active
        Start       0             true
        Pro         31            true
        Old         10            false
    """),
    "tariff_payment_conditions": table("""
        tariff_id payment_system_id client_fee_rate discount_from_market_rate
        1         1                 0.030           0
        1         2                 0.028           0
        2         1                 0.025           0.005
        2         2                 0.024           0.004
    """),
    "checkout_requests": table("""
        account_id requested_payment_system_id created_at status
        1          2                           2024-01-15 approved
        2          1                           2024-01-15 new
    """),
    "payment_disputes": parse_positional_rows(
        "payment_disputes",
        """
        2 chargeback lost 2024-01-20 2024-02-10 600 550 5
        2 fraud      LOST 2023-12-01 -          10  -   1
        1 fraud      lost 2024-02-01 -          40  -   -
        3 dispute    lost 2024-03-01 -          10  3   2
        4 dispute    lost 2024-02-20 2024-02-21 5   9   -
    """,
    ),
    "operating_expenses": table("""
        incurred_at category       amount
        2024-01-01  infrastructure 7
        2024-01-31  -              1
        2024-02-01  sales          4
        2024-02-01  tax            2
        2024-02-01  support        -
    """),
    "rate_offers": [
        {
            "tier_floors": [0, 950],
            "cost_rates": ["0.019", "0.012"],
            "client_rates": ["0.029"],
        },
        {
            "tier_floors": [0, None, 500],
            "cost_rates": ["0.017"],
            "client_rates": [None, "0.03"],
        },
    ],
}

_INVALID_PAYMENTS = parse_positional_rows(
    "payments",
    """
    -  9 1 2024-01-15   -5  0    0    0      0    0 0     0     succeeded false
    1  1 2 2024-01-06  100  0.03 0.02 0      3    2 0.50 90     succeeded false
    77 1 1 2024-01-15    1  0.03 0.04 0      2    3 0     0     FAILED    false
    2  1 2 2024-01-11  100  0.03 0.02 0.005  3.02 2 1.02 96.98  succeeded false
""",
)
_INVALID_PAYMENTS[1]["platform_margin_rate"] = "0.02"
_INVALID_SUBSCRIPTIONS = table("""
    account_id tariff_id purchased_at valid_from paid_till  status
    77         9         2024-02-01   2024-01-01 2025-01-01 paused
    3          9         2024-01-01   2024-01-01 2024-01-01 active
""")

# Overrides for EXAMPLE_TABLES that add invalid payments 8 to 11 and subscriptions 4 and 5.
TABLES_WITH_INVALID_ROWS = {
    "payments": EXAMPLE_TABLES["payments"] + _INVALID_PAYMENTS,
    "subscriptions": EXAMPLE_TABLES["subscriptions"] + _INVALID_SUBSCRIPTIONS,
}
