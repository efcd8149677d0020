SELECT date_trunc('month', created_at)::DATE AS payment_month,
       count(DISTINCT (payment_system_id, created_at::DATE, account_id >> 6)) AS stored_bitmaps,
       count(DISTINCT account_id) AS transacting_accounts
FROM payments
WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
GROUP BY ALL
