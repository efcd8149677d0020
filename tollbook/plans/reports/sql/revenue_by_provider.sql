SELECT payment_system_name AS payment_system,
       count(*) AS successful_payments,
       count(DISTINCT account_id) AS unique_clients,
       sum(amount)::DECIMAL(28, 2) AS gross_revenue,
       (sum(amount) / nullif(count(*), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS aov,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_commission,
       (sum(amount) - sum(client_fee_amount))::DECIMAL(28, 2) AS net_revenue,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS avg_ecr
FROM payments
JOIN payment_systems USING (payment_system_id)
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY ALL
ORDER BY gross_revenue DESC, payment_system
