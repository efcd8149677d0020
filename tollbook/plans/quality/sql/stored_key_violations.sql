WITH repeats(table_name, rule, sizes) AS (VALUES
    ('accounts', 'primary_key',
     ARRAY(SELECT count(*) FROM accounts GROUP BY account_id HAVING count(account_id) > 1)),
    ('accounts', 'unique_key',
     ARRAY(SELECT count(*) FROM accounts GROUP BY email HAVING count(email) > 1)),
    ('payment_systems', 'primary_key',
     ARRAY(SELECT count(*) FROM payment_systems GROUP BY payment_system_id HAVING count(payment_system_id) > 1)),
    ('payment_systems', 'unique_key',
     ARRAY(SELECT count(*) FROM payment_systems GROUP BY payment_system_name HAVING count(payment_system_name) > 1)),
    ('payment_system_volume_tiers', 'primary_key',
     ARRAY(SELECT count(*) FROM payment_system_volume_tiers GROUP BY volume_tier_id HAVING count(volume_tier_id) > 1)),
    ('payment_system_volume_tiers', 'unique_key',
     ARRAY(SELECT count(*) FROM payment_system_volume_tiers GROUP BY payment_system_id, tier_name HAVING count(tier_name) > 1)),
    ('tariffs', 'primary_key',
     ARRAY(SELECT count(*) FROM tariffs GROUP BY tariff_id HAVING count(tariff_id) > 1)),
    ('tariffs', 'unique_key',
     ARRAY(SELECT count(*) FROM tariffs GROUP BY tariff_name HAVING count(tariff_name) > 1)),
    ('tariff_payment_conditions', 'primary_key',
     ARRAY(SELECT count(*) FROM tariff_payment_conditions GROUP BY condition_id HAVING count(condition_id) > 1)),
    ('tariff_payment_conditions', 'unique_key',
     ARRAY(SELECT count(*) FROM tariff_payment_conditions GROUP BY tariff_id, payment_system_id HAVING count(payment_system_id) > 1)),
    ('subscriptions', 'primary_key',
     ARRAY(SELECT count(*) FROM subscriptions GROUP BY subscription_id HAVING count(subscription_id) > 1)),
    ('account_risk_profiles', 'primary_key',
     ARRAY(SELECT count(*) FROM account_risk_profiles GROUP BY risk_profile_id HAVING count(risk_profile_id) > 1)),
    ('account_risk_profiles', 'unique_key',
     ARRAY(SELECT count(*) FROM account_risk_profiles GROUP BY account_id HAVING count(account_id) > 1)),
    ('payments', 'primary_key',
     ARRAY(SELECT count(*) FROM payments GROUP BY payment_id HAVING count(payment_id) > 1)),
    ('checkout_requests', 'primary_key',
     ARRAY(SELECT count(*) FROM checkout_requests GROUP BY request_id HAVING count(request_id) > 1))
)
SELECT table_name, rule, len(sizes) AS repeated_keys, coalesce(list_sum(sizes), 0)::BIGINT AS violations
FROM repeats
