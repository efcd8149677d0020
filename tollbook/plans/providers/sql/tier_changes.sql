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
SELECT cur.payment_system_id, cur.pricing_month,
       old.monthly_volume AS previous_volume, cur.monthly_volume,
       old.tier_name AS previous_tier_name, cur.tier_name,
       old.provider_cost_rate AS previous_cost_rate, cur.provider_cost_rate
FROM tiered cur
JOIN tiered old
  ON old.payment_system_id = cur.payment_system_id AND old.pricing_month + INTERVAL 1 MONTH = cur.pricing_month
WHERE old.volume_tier_id <> cur.volume_tier_id
