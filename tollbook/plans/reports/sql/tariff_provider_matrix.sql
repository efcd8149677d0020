WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted)
SELECT tariff_name, payment_system_name,
       (100 * any_value(c.client_fee_rate))::DECIMAL(18, 3) AS base_client_fee_rate_pct,
       (100 * any_value(discount_from_market_rate))::DECIMAL(18, 3) AS discount_from_market_pct_points,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (100 * sum(amount::DECIMAL(28, 2) * risk_surcharge_rate) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_risk_surcharge_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue
FROM tariff_payment_conditions c
JOIN tariffs USING (tariff_id)
JOIN payment_systems USING (payment_system_id)
LEFT JOIN valid USING (tariff_id, payment_system_id)
GROUP BY c.tariff_id, tariff_name, payment_system_name
ORDER BY c.tariff_id, payment_system_name
