WITH orphans(table_name, rule, ids) AS (VALUES
    ('payments', 'account_id',
     ARRAY(SELECT account_id AS id FROM payments WHERE id IS NOT NULL AND id NOT IN (SELECT account_id FROM accounts))),
    ('payments', 'payment_system_id',
     ARRAY(SELECT payment_system_id AS id FROM payments WHERE id IS NOT NULL AND id NOT IN (SELECT payment_system_id FROM payment_systems))),
    ('payments', 'tariff_id',
     ARRAY(SELECT tariff_id AS id FROM payments WHERE id IS NOT NULL AND id NOT IN (SELECT tariff_id FROM tariffs))),
    ('subscriptions', 'account_id',
     ARRAY(SELECT account_id AS id FROM subscriptions WHERE id IS NOT NULL AND id NOT IN (SELECT account_id FROM accounts))),
    ('subscriptions', 'tariff_id',
     ARRAY(SELECT tariff_id AS id FROM subscriptions WHERE id IS NOT NULL AND id NOT IN (SELECT tariff_id FROM tariffs))),
    ('account_risk_profiles', 'account_id',
     ARRAY(SELECT account_id AS id FROM account_risk_profiles WHERE id IS NOT NULL AND id NOT IN (SELECT account_id FROM accounts))),
    ('checkout_requests', 'account_id',
     ARRAY(SELECT account_id AS id FROM checkout_requests WHERE id IS NOT NULL AND id NOT IN (SELECT account_id FROM accounts))),
    ('checkout_requests', 'requested_payment_system_id',
     ARRAY(SELECT requested_payment_system_id AS id FROM checkout_requests WHERE id IS NOT NULL AND id NOT IN (SELECT payment_system_id FROM payment_systems))),
    ('tariff_payment_conditions', 'tariff_id',
     ARRAY(SELECT tariff_id AS id FROM tariff_payment_conditions WHERE id IS NOT NULL AND id NOT IN (SELECT tariff_id FROM tariffs))),
    ('tariff_payment_conditions', 'payment_system_id',
     ARRAY(SELECT payment_system_id AS id FROM tariff_payment_conditions WHERE id IS NOT NULL AND id NOT IN (SELECT payment_system_id FROM payment_systems))),
    ('payment_system_volume_tiers', 'payment_system_id',
     ARRAY(SELECT payment_system_id AS id FROM payment_system_volume_tiers WHERE id IS NOT NULL AND id NOT IN (SELECT payment_system_id FROM payment_systems)))
)
SELECT table_name, rule, len(ids) AS violations, len(list_distinct(ids)) AS missing_keys
FROM orphans
