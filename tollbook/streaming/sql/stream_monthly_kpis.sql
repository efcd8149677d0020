WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted),
months AS (SELECT date_trunc('month', created_at)::DATE AS payment_month, count(*) AS all_attempts FROM payments GROUP BY ALL)
SELECT payment_month, all_attempts,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM months
LEFT JOIN valid ON payment_month = date_trunc('month', created_at)::DATE
GROUP BY ALL
