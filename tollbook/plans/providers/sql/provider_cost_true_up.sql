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
    LEFT JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.monthly_volume
     AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
)
SELECT m.payment_system_id, pricing_month, monthly_volume, volume_tier_id,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS booked_cost,
       sum((amount::DECIMAL(28, 2) * m.provider_cost_rate)::DECIMAL(18, 2))::DECIMAL(28, 2) AS due_cost,
       (due_cost - booked_cost)::DECIMAL(28, 2) AS true_up,
       if(volume_tier_id IS NULL, NULL, count(*) FILTER (p.provider_cost_rate <> m.provider_cost_rate))
           AS payments_at_other_rate
FROM tiered m
JOIN payments p ON p.payment_system_id = m.payment_system_id AND pricing_month = date_trunc('month', created_at)::DATE
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY 1, 2, 3, 4
