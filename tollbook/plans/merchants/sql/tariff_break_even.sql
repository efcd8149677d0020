WITH offers AS (
    SELECT tariff_id, payment_system_id, monthly_price, discount_from_market_rate,
           (monthly_price / nullif(greatest(discount_from_market_rate, 0), 0))::DECIMAL(38, 7)::DECIMAL(28, 2)
               AS break_even_volume
    FROM tariff_payment_conditions
    JOIN tariffs USING (tariff_id)
),
merchant_months AS (
    SELECT payment_system_id, account_id, date_trunc('month', created_at), sum(amount) AS volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT offers.*,
       count(volume) AS merchant_months,
       if(break_even_volume IS NULL, NULL, count(*) FILTER (volume >= break_even_volume)) AS merchant_months_reaching
FROM offers
LEFT JOIN merchant_months USING (payment_system_id)
GROUP BY 1, 2, 3, 4, 5
