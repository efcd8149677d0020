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
    JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.monthly_volume
     AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
pricing AS (
    SELECT row_number() OVER (ORDER BY payment_system_id, pricing_month) AS monthly_pricing_id,
           payment_system_id, pricing_month, monthly_volume, volume_tier_id, provider_cost_rate
    FROM tiered
)
SELECT * FROM pricing
