-- Every undeleted payment of the status :status, with what the nine other tables say about it.
-- Run it on a loaded folder; for example:
--   python -m tollbook sql payment_details.sql --input /data/loaded --parameters status=refunded

CREATE TEMPORARY VIEW chosen_payments AS
SELECT * FROM payments WHERE status = :status AND NOT is_deleted;

CREATE TEMPORARY VIEW coverage AS
SELECT p.payment_id, count(*) AS subscriptions
FROM chosen_payments p
JOIN subscriptions s
  ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
GROUP BY p.payment_id;

WITH demand AS (
    SELECT account_id, requested_payment_system_id AS payment_system_id, count(*) AS requests
    FROM checkout_requests
    GROUP BY ALL
)
SELECT p.payment_id, p.amount, p.platform_margin_rate, a.region, r.risk_level,
       ps.payment_system_name, t.tariff_name, v.tier_name, c.client_fee_rate AS listed_rate,
       coalesce(coverage.subscriptions, 0) AS covering_subscriptions,
       coalesce(demand.requests, 0) AS provider_requests
FROM chosen_payments p
JOIN payment_systems ps ON ps.payment_system_id = p.payment_system_id
JOIN tariffs t ON t.tariff_id = p.tariff_id
JOIN payment_system_monthly_pricing m ON m.monthly_pricing_id = p.monthly_pricing_id
JOIN payment_system_volume_tiers v ON v.volume_tier_id = m.volume_tier_id
LEFT JOIN tariff_payment_conditions c
  ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
LEFT JOIN coverage ON coverage.payment_id = p.payment_id
JOIN (accounts a LEFT JOIN account_risk_profiles r ON r.account_id = a.account_id)
  ON a.account_id = p.account_id
LEFT JOIN demand
  ON demand.account_id = p.account_id AND demand.payment_system_id = p.payment_system_id;
