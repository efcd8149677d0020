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
SELECT pricing_month, payment_system_name, monthly_volume, tier_name,
       min_monthly_volume AS tier_min_volume,
       max_monthly_volume AS tier_max_volume,
       (100 * base_market_fee_rate)::DECIMAL(18, 3) AS market_fee_rate_pct,
       (100 * provider_cost_rate)::DECIMAL(18, 3) AS provider_cost_rate_pct,
       (100 * (base_market_fee_rate - provider_cost_rate))::DECIMAL(18, 3) AS wholesale_discount_vs_market_pct_points
FROM tiered
JOIN payment_systems USING (payment_system_id)
ORDER BY pricing_month, payment_system_name
