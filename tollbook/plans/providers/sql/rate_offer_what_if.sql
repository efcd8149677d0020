WITH volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS monthly_volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
places AS (SELECT tariff_id, row_number() OVER (ORDER BY tariff_id) AS i FROM tariffs),
terms AS (
    SELECT *, cost_rates[list_max([i FOR i IN generate_series(1, len(tier_floors)) IF tier_floors[i] <= monthly_volume])]
                  AS offered_cost
    FROM volumes
    JOIN rate_offers USING (payment_system_id)
),
repriced AS (
    SELECT m.payment_system_id, pricing_month, monthly_volume, platform_fee_amount,
           amount::DECIMAL(28, 2) * (coalesce(client_rates[i] + risk_surcharge_rate, client_fee_rate)
                                     - coalesce(offered_cost, provider_cost_rate)) AS offered_fee
    FROM terms m
    JOIN payments p ON p.payment_system_id = m.payment_system_id AND pricing_month = date_trunc('month', created_at)::DATE
    LEFT JOIN places USING (tariff_id)
    WHERE status = 'succeeded' AND NOT is_deleted
)
SELECT payment_system_id, pricing_month, monthly_volume,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS booked_revenue,
       sum(offered_fee::DECIMAL(18, 2))::DECIMAL(28, 2) AS offered_revenue,
       (offered_revenue - booked_revenue)::DECIMAL(28, 2) AS revenue_change
FROM repriced
GROUP BY 1, 2, 3
