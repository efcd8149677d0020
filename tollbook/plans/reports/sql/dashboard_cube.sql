WITH valid AS (
    SELECT p.*, date_trunc('month', p.created_at)::DATE AS payment_month, business_segment
    FROM payments p
    LEFT JOIN accounts USING (account_id)
    WHERE status = 'succeeded' AND NOT is_deleted
)
SELECT grouping(payment_month, payment_system_id, tariff_id, business_segment)::INT AS rolled_up,
       payment_month, payment_system_id, tariff_id, business_segment,
       count(*) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM valid
GROUP BY CUBE (payment_month, payment_system_id, tariff_id, business_segment)
HAVING count(*) > 0
