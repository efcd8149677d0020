WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted)
SELECT tariff_id, tariff_name, monthly_price,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       count(DISTINCT payment_system_id) AS payment_systems_used,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(amount::DECIMAL(28, 2) * risk_surcharge_rate)::DECIMAL(28, 2) AS risk_surcharge_revenue,
       (100 * sum(amount::DECIMAL(28, 2) * (client_fee_rate - risk_surcharge_rate)) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3)
           AS weighted_base_client_fee_rate_pct,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_effective_client_fee_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM tariffs
LEFT JOIN valid USING (tariff_id)
GROUP BY ALL
ORDER BY tariff_id
