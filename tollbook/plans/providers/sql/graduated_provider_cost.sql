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
),
costs AS (
    SELECT payment_system_id, pricing_month, monthly_volume,
           (monthly_volume * m.provider_cost_rate)::DECIMAL(28, 2) AS whole_volume_cost,
           sum(greatest(0, least(monthly_volume, band.max_monthly_volume) - band.min_monthly_volume)
               * band.provider_cost_rate)::DECIMAL(28, 2) AS graduated_cost
    FROM tiered m
    JOIN payment_system_volume_tiers band USING (payment_system_id)
    GROUP BY ALL
)
SELECT *, (graduated_cost - whole_volume_cost)::DECIMAL(28, 2) AS cost_difference FROM costs
