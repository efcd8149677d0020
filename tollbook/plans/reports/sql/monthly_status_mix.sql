WITH counts AS (
    SELECT date_trunc('month', created_at)::DATE AS payment_month, status, count(*) AS payment_count
    FROM payments
    WHERE NOT is_deleted
    GROUP BY ALL
),
months AS (SELECT payment_month, sum(payment_count) AS whole FROM counts GROUP BY ALL)
SELECT counts.*, (100 * payment_count / nullif(whole, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS monthly_status_share_pct
FROM counts
JOIN months USING (payment_month)
ORDER BY payment_month, payment_count DESC, status
