WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
incoming AS (SELECT * EXCLUDE (updated_at) FROM latest WHERE amount IS NOT NULL),
booked AS (SELECT payment_id, account_id, payment_system_id, created_at, amount, status, is_deleted FROM payments),
merged AS (FROM incoming UNION ALL FROM booked ANTI JOIN incoming USING (payment_id)),
touched AS (
    SELECT DISTINCT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month
    FROM (FROM incoming UNION ALL FROM booked SEMI JOIN incoming USING (payment_id))
),
before AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           sum(amount) AS volume, sum(payment_system_fee_amount) AS cost
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
after AS (SELECT *, date_trunc('month', created_at)::DATE AS pricing_month FROM merged WHERE status = 'succeeded' AND NOT is_deleted),
volumes AS (
    SELECT payment_system_id, pricing_month,
           coalesce(volume, 0)::DECIMAL(28, 2) AS booked_volume,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS restated_volume,
           coalesce(cost, 0)::DECIMAL(28, 2) AS booked_cost
    FROM touched
    LEFT JOIN before USING (payment_system_id, pricing_month)
    LEFT JOIN after USING (payment_system_id, pricing_month)
    GROUP BY ALL
),
tiered AS (
    SELECT v.*, t.* EXCLUDE (payment_system_id)
    FROM volumes v
    LEFT JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.restated_volume
     AND (t.max_monthly_volume IS NULL OR v.restated_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
)
SELECT payment_system_id, pricing_month, booked_volume, restated_volume, booked_cost,
       volume_tier_id, provider_cost_rate,
       sum((coalesce(amount, 0)::DECIMAL(28, 2) * provider_cost_rate)::DECIMAL(18, 2))::DECIMAL(28, 2) AS restated_cost
FROM tiered
LEFT JOIN after USING (payment_system_id, pricing_month)
GROUP BY ALL
