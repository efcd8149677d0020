WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
incoming AS (SELECT * EXCLUDE (updated_at) FROM latest WHERE amount IS NOT NULL),
booked AS (SELECT payment_id, account_id, payment_system_id, created_at, amount, status, is_deleted FROM payments),
merged AS (FROM incoming UNION ALL FROM booked ANTI JOIN incoming USING (payment_id)),
changed AS (FROM merged EXCEPT FROM booked)
SELECT *,
       CASE WHEN payment_id NOT IN (SELECT payment_id FROM booked) THEN 'inserted'
            WHEN payment_id IN (SELECT payment_id FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged
