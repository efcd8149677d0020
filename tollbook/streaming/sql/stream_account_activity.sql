SELECT payment_system_id, created_at::DATE AS activity_date,
       count(DISTINCT account_id) AS transacting_accounts
FROM payments
WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
GROUP BY ALL
