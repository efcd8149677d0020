SELECT account_id, payment_system_name AS payment_system, count(*) AS payment_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM payments
JOIN payment_systems USING (payment_system_id)
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY account_id, payment_system_id, payment_system_name
QUALIFY rank() OVER (PARTITION BY account_id ORDER BY -sum(amount), payment_system_id) = 1
ORDER BY revenue DESC, account_id NULLS FIRST
