WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
history AS (
    SELECT payment_id, min(updated_at) AS first_updated_at, count(DISTINCT updated_at) AS versions
    FROM payment_attempts
    GROUP BY ALL
)
SELECT * FROM latest JOIN history USING (payment_id)
