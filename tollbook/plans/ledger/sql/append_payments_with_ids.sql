WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
)
SELECT (SELECT coalesce(max(payment_id), 0) FROM payments)
           + row_number() OVER (ORDER BY created_at, latest.payment_id) AS payment_id,
       latest.payment_id AS source_payment_id,
       account_id, payment_system_id, created_at, amount, status, is_deleted
FROM latest
ANTI JOIN payments USING (payment_id)
