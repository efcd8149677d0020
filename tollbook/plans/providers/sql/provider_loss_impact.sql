WITH routed AS (
    SELECT p.*, date_trunc('month', p.created_at)::DATE AS pricing_month,
           (SELECT min_by(b.payment_system_id, (c.client_fee_rate, b.payment_system_id))
            FROM payment_systems b
            JOIN tariff_payment_conditions c USING (payment_system_id)
            JOIN account_providers e USING (payment_system_id)
            WHERE b.is_active AND b.provider_type = s.provider_type
              AND b.payment_system_id <> p.payment_system_id AND c.tariff_id = p.tariff_id
              AND e.account_id = p.account_id AND e.enabled_at <= p.created_at
              AND (e.disabled_at IS NULL OR p.created_at < e.disabled_at)) AS receiver
    FROM payments p
    JOIN payment_systems s USING (payment_system_id)
    WHERE status = 'succeeded' AND NOT is_deleted
),
months AS (
    SELECT payment_system_id, pricing_month,
           sum(amount)::DECIMAL(28, 2) AS monthly_volume,
           count(DISTINCT account_id) FILTER (receiver IS NULL) AS stranded_accounts,
           coalesce(sum(amount) FILTER (receiver IS NULL), 0)::DECIMAL(28, 2) AS stranded_volume,
           coalesce(sum(client_fee_amount) FILTER (receiver IS NULL), 0)::DECIMAL(28, 2)
               AS lost_client_fees
    FROM routed
    GROUP BY ALL
),
received AS (
    SELECT r.payment_system_id, r.pricing_month, receiver,
           coalesce(any_value(m.monthly_volume), 0) AS booked, sum(amount) AS moved
    FROM routed r
    LEFT JOIN months m ON m.payment_system_id = receiver AND m.pricing_month = r.pricing_month
    WHERE receiver IS NOT NULL
    GROUP BY 1, 2, 3
),
-- Every volume that a scenario prices: saved costs count with 1, and new ones with -1.
volumes AS (
    SELECT payment_system_id, pricing_month, payment_system_id AS carrier,
           monthly_volume AS volume, 1 AS sign
    FROM months
    UNION ALL SELECT payment_system_id, pricing_month, receiver, booked, 1 FROM received
    UNION ALL SELECT payment_system_id, pricing_month, receiver, booked + moved, -1 FROM received
),
costs AS (
    SELECT payment_system_id, pricing_month,
           (sign * volume)::DECIMAL(28, 2) * (
               SELECT min_by(provider_cost_rate, (min_monthly_volume, volume_tier_id))
               FROM payment_system_volume_tiers t
               WHERE t.payment_system_id = carrier AND min_monthly_volume <= volume
                 AND (max_monthly_volume IS NULL OR volume < max_monthly_volume)) AS saved
    FROM volumes
)
SELECT months.*,
       if(count(saved) = count(*), sum(saved) - lost_client_fees, NULL)::DECIMAL(28, 2)
           AS revenue_change
FROM months
JOIN costs USING (payment_system_id, pricing_month)
GROUP BY 1, 2, 3, 4, 5, 6
