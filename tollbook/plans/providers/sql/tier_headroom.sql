WITH volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS monthly_volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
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
)
SELECT m.payment_system_id, m.pricing_month, m.monthly_volume, m.tier_name, m.provider_cost_rate,
       (m.monthly_volume - m.min_monthly_volume)::DECIMAL(28, 2) AS cushion,
       up.tier_name AS next_tier_name,
       up.provider_cost_rate AS next_cost_rate,
       (up.min_monthly_volume - m.monthly_volume)::DECIMAL(28, 2) AS volume_to_next_tier
FROM tiered m
LEFT JOIN payment_system_volume_tiers up
  ON up.payment_system_id = m.payment_system_id AND up.min_monthly_volume > m.monthly_volume
QUALIFY row_number() OVER (PARTITION BY m.payment_system_id, m.pricing_month
                           ORDER BY up.min_monthly_volume, up.volume_tier_id) = 1
