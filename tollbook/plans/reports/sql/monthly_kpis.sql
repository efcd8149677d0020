WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted),
months AS (SELECT date_trunc('month', created_at)::DATE AS payment_month, count(*) AS all_attempts FROM payments GROUP BY ALL)
SELECT payment_month, all_attempts,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       (100 * count(payment_id) / nullif(all_attempts, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS success_rate_pct,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(merchant_net_amount)::DECIMAL(28, 2) AS merchant_net_volume,
       sum(amount::DECIMAL(28, 2) * risk_surcharge_rate)::DECIMAL(28, 2) AS risk_surcharge_revenue,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_client_fee_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct,
       (sum(sum(amount)) OVER so_far)::DECIMAL(28, 2) AS cumulative_gross_payment_volume,
       (sum(sum(platform_fee_amount)) OVER so_far)::DECIMAL(28, 2) AS cumulative_platform_revenue
FROM months
LEFT JOIN valid ON payment_month = date_trunc('month', created_at)::DATE
GROUP BY payment_month, all_attempts
WINDOW so_far AS (ORDER BY payment_month)
ORDER BY payment_month
