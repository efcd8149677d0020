SELECT business_segment, company_size,
       count(DISTINCT account_id) AS transacting_accounts,
       count(*) AS successful_payments,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount
FROM payments
JOIN accounts USING (account_id)
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY ALL
ORDER BY gross_payment_volume DESC, business_segment NULLS FIRST, company_size NULLS FIRST
