WITH covered AS (SELECT * FROM payments SEMI JOIN accounts USING (account_id) WHERE status = 'succeeded' AND NOT is_deleted),
main AS (
    SELECT account_id, payment_system_name AS main_payment_system
    FROM covered
    JOIN payment_systems USING (payment_system_id)
    GROUP BY account_id, payment_system_id, payment_system_name
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY -sum(amount), payment_system_id) = 1
)
SELECT account_id, email, region, business_segment, company_size, main_payment_system,
       count(*) AS successful_payments,
       sum(amount)::DECIMAL(28, 2) AS gross_revenue,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_commission,
       (sum(amount) - sum(client_fee_amount))::DECIMAL(28, 2) AS net_revenue,
       (100 * sum(amount) / nullif((SELECT sum(amount) FROM covered), 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS revenue_share_pct
FROM covered
JOIN accounts USING (account_id)
LEFT JOIN main USING (account_id)
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY gross_revenue DESC, account_id
LIMIT 20
