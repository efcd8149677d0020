SELECT 'rows_accounts' AS expectation, count(*) AS observed, count(*) > 0 AS passed FROM accounts
UNION ALL SELECT 'rows_payment_systems', count(*), count(*) > 0 FROM payment_systems
UNION ALL SELECT 'rows_payment_system_volume_tiers', count(*), count(*) > 0 FROM payment_system_volume_tiers
UNION ALL SELECT 'rows_tariffs', count(*), count(*) > 0 FROM tariffs
UNION ALL SELECT 'rows_tariff_payment_conditions', count(*), count(*) = (SELECT count(*) FROM tariffs) * (SELECT count(*) FROM payment_systems) FROM tariff_payment_conditions
UNION ALL SELECT 'rows_subscriptions', count(*), count(*) > 0 FROM subscriptions
UNION ALL SELECT 'rows_account_risk_profiles', count(*), count(*) = (SELECT count(*) FROM accounts) FROM account_risk_profiles
UNION ALL SELECT 'rows_payments', count(*), count(*) > 0 FROM payments
UNION ALL SELECT 'rows_checkout_requests', count(*), count(*) > 0 FROM checkout_requests
UNION ALL SELECT 'no_null_in_payments', count(*), count(*) = 0 FROM (FROM payments EXCEPT ALL FROM payments WHERE COLUMNS(*) IS NOT NULL)
UNION ALL SELECT 'rate_covers_cost', count(*), count(*) = 0 FROM payments WHERE client_fee_rate < provider_cost_rate
UNION ALL SELECT 'platform_fee_not_negative', count(*), count(*) = 0 FROM payments WHERE platform_fee_amount < 0
UNION ALL SELECT 'periods_positive', count(*), count(*) = 0 FROM subscriptions WHERE paid_till <= valid_from
