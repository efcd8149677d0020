WITH primaries AS (
    SELECT account_id, payment_system_id AS primary_payment_system_id, sum(amount)::DECIMAL(28, 2) AS primary_volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY account_id, payment_system_id
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY -sum(amount), payment_system_id) = 1
)
SELECT account_id, payment_system_id, primary_payment_system_id
FROM accounts
LEFT JOIN primaries USING (account_id)
JOIN payment_systems ON payment_system_id IS DISTINCT FROM primary_payment_system_id
