SELECT payment_system_id, sum(amount)::DECIMAL(28, 2) AS gmv, sum(platform_fee_amount)::DECIMAL(28, 2) AS revenue
FROM payments
GROUP BY ALL
ORDER BY revenue DESC, payment_system_id
