WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS monthly_volume
    FROM latest
    WHERE status = 'succeeded' AND NOT is_deleted AND amount >= 0
    GROUP BY ALL
),
tiered AS (
    SELECT v.*, t.* EXCLUDE (payment_system_id)
    FROM volumes v
    LEFT JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.monthly_volume
     AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
covered AS (
    SELECT p.*, s.tariff_id
    FROM latest p
    LEFT JOIN subscriptions s
      ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
    QUALIFY row_number() OVER (PARTITION BY p.payment_id
                               ORDER BY s.valid_from DESC, s.subscription_id DESC) = 1
)
SELECT p.payment_id,
       CASE WHEN p.amount IS NULL OR p.amount < 0 THEN 'bad_amount'
            WHEN m.monthly_volume IS NOT NULL AND m.volume_tier_id IS NULL THEN 'no_tier'
            WHEN p.tariff_id IS NULL THEN 'no_subscription'
            WHEN m.volume_tier_id IS NULL OR c.condition_id IS NULL OR r.risk_profile_id IS NULL THEN 'missing_rate'
            WHEN c.client_fee_rate + r.risk_surcharge_rate < m.provider_cost_rate THEN 'fee_below_cost'
            WHEN c.client_fee_rate + r.risk_surcharge_rate >= 10 THEN 'rate_too_large'
       END AS reason
FROM covered p
LEFT JOIN tiered m
  ON m.payment_system_id = p.payment_system_id AND m.pricing_month = date_trunc('month', p.created_at)::DATE
LEFT JOIN tariff_payment_conditions c
  ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
LEFT JOIN account_risk_profiles r ON r.account_id = p.account_id
WHERE reason IS NOT NULL
