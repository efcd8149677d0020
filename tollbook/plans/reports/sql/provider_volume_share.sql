WITH known AS (
    SELECT * FROM payments JOIN payment_systems USING (payment_system_id) WHERE status = 'succeeded' AND NOT is_deleted
)
SELECT payment_system_name,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (100 * sum(amount) / nullif((SELECT sum(amount) FROM known), 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS payment_volume_share_pct
FROM known
GROUP BY payment_system_name
ORDER BY gross_payment_volume DESC, payment_system_name
