WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY payment_system_id ORDER BY created_at, payment_id)
           - row_number() OVER (PARTITION BY payment_system_id, status ORDER BY created_at, payment_id) AS run
    FROM payments
    WHERE NOT is_deleted
)
SELECT payment_system_id,
       first(payment_id ORDER BY created_at, payment_id) AS first_payment_id,
       min(created_at) AS started_at,
       max(created_at) AS ended_at,
       count(*) AS failed_payments,
       count(DISTINCT account_id) AS accounts_affected,
       sum(amount)::DECIMAL(28, 2) AS failed_amount
FROM runs
WHERE status = 'failed'
GROUP BY payment_system_id, run
HAVING count(*) >= 3
