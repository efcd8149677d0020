WITH counts AS (SELECT status, is_deleted, count(*) AS payment_count FROM payments GROUP BY ALL)
SELECT *, (100 * payment_count / nullif((SELECT count(*) FROM payments), 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS share_of_all_payments_pct
FROM counts
ORDER BY payment_count DESC, status, is_deleted
