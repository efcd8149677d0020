WITH checked AS (
    SELECT *,
           status = 'succeeded' AND NOT is_deleted AS valid,
           [client_fee_amount, payment_system_fee_amount, platform_fee_amount, merchant_net_amount] AS money,
           [client_fee_rate, provider_cost_rate, risk_surcharge_rate] AS rates,
           (account_id IN (SELECT account_id FROM accounts)
            AND payment_system_id IN (SELECT payment_system_id FROM payment_systems)
            AND tariff_id IN (SELECT tariff_id FROM tariffs)
            AND amount >= 0 AND list_min(money) >= 0
            AND list_min(rates) >= 0 AND list_max(rates) < 1
            AND status IN ('succeeded', 'failed', 'refunded', 'pending')
            AND client_fee_rate >= provider_cost_rate
            AND client_fee_amount >= payment_system_fee_amount
            AND client_fee_amount - payment_system_fee_amount - platform_fee_amount BETWEEN -0.01 AND 0.01
            AND (valid OR money = [0, 0, 0, 0])) IS TRUE AS published
    FROM payments
)
SELECT date_trunc('month', created_at)::DATE AS payment_month,
       count(*) FILTER (published) AS published_rows,
       count(*) FILTER (NOT published) AS quarantined_rows,
       coalesce(sum(amount) FILTER (published AND valid), 0)::DECIMAL(28, 2) AS gross_payment_volume,
       coalesce(sum(platform_fee_amount) FILTER (published AND valid), 0)::DECIMAL(28, 2)
           AS platform_transaction_revenue
FROM checked
GROUP BY ALL
