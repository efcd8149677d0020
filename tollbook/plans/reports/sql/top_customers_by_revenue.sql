SELECT account_id, email, region, business_segment, company_size, account_status, risk_level, risk_score,
       (100 * chargeback_rate)::DECIMAL(18, 3) AS chargeback_rate_pct,
       (100 * refund_rate)::DECIMAL(18, 3) AS refund_rate_pct,
       count(*) AS successful_payments,
       count(DISTINCT p.payment_system_id) AS payment_systems_used,
       count(DISTINCT p.tariff_id) AS tariffs_used,
       min(p.created_at) AS first_payment_at,
       max(p.created_at) AS last_payment_at,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(amount::DECIMAL(28, 2) * p.risk_surcharge_rate)::DECIMAL(28, 2) AS risk_surcharge_revenue,
       sum(merchant_net_amount)::DECIMAL(28, 2) AS merchant_net_volume,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM payments p
JOIN accounts USING (account_id)
JOIN account_risk_profiles USING (account_id)
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY ALL
ORDER BY platform_transaction_revenue DESC, account_id
LIMIT 100
