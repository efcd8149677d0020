SELECT *
FROM (VALUES
    ('accounts', (SELECT count(*) FROM accounts)),
    ('payment_systems', (SELECT count(*) FROM payment_systems)),
    ('payment_system_volume_tiers', (SELECT count(*) FROM payment_system_volume_tiers)),
    ('tariffs', (SELECT count(*) FROM tariffs)),
    ('tariff_payment_conditions', (SELECT count(*) FROM tariff_payment_conditions)),
    ('subscriptions', (SELECT count(*) FROM subscriptions)),
    ('account_risk_profiles', (SELECT count(*) FROM account_risk_profiles)),
    ('payments', (SELECT count(*) FROM payments)),
    ('checkout_requests', (SELECT count(*) FROM checkout_requests))
) counts(table_name, row_count)
ORDER BY table_name
