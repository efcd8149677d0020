"""Synthetic CSV records for a small, valid delivery."""

VALID_DELIVERY = {
    "accounts": [
        '1,a@x.example,2024-01-01 00:00:00," Port, ""Old""\r\nTown\\",saas,small,active,'
    ],
    "payment_systems": ['2,bank,acquirer,3e-2,"two\n\nparagraphs",é😀,True'],
    "payment_system_volume_tiers": ["3,2,A,0,,0.02"],
    "tariffs": ["4,Plus,100,text,true"],
    "tariff_payment_conditions": ["5,4,2,0.028,0.0019999999999999983"],
    "subscriptions": [
        "6,1,4,2024-01-01 00:00:00,2024-01-01 00:00:00,2025-01-01 00:00:00,active"
    ],
    "account_risk_profiles": ["7,1,low,0.1,0.001,0.01,0,2024-01-01 00:00:00"],
    "payment_system_monthly_pricing": ["8,2,2024-01-01,100,3,0.02"],
    "payments": [
        "9,1,2,4,8,2024-01-02 00:00:00,100,0.028,0.02,0,2.8,2,0.8,97.2,succeeded,False"
    ],
    "checkout_requests": [],
}


def build_delivery(delivery_no: int, **extra_records: list[str]) -> list[dict]:
    """Build `csv_records` rows for the valid delivery, appending any extra records per table."""
    return [
        {
            "delivery_no": delivery_no,
            "target_table": table,
            "record_no": record_no,
            "record_text": text,
        }
        for table, records in VALID_DELIVERY.items()
        for record_no, text in enumerate(
            ["header", *records, *extra_records.get(table, [])], start=1
        )
    ]
