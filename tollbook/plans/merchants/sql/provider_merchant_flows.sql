WITH used AS (
    SELECT DISTINCT payment_system_id, account_id, date_trunc('month', created_at)::DATE AS payment_month
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
),
sides AS (
    SELECT *, true AS is_now FROM used
    UNION ALL
    SELECT * REPLACE (last_day(payment_month) + 1 AS payment_month), false FROM used
),
merchants AS (
    SELECT account_id, payment_month, count(*) FILTER (is_now) AS providers_now,
           count(*) FILTER (NOT is_now) AS providers_before,
           payment_month = min(payment_month) OVER (PARTITION BY account_id) AS is_first
    FROM sides
    GROUP BY account_id, payment_month
),
members AS (
    SELECT payment_system_id, account_id, payment_month,
           bool_or(is_now) AS is_active, bool_or(NOT is_now) AS was_active
    FROM (SELECT * REPLACE (unnest([payment_system_id, NULL]) AS payment_system_id) FROM sides)
    GROUP BY ALL
)
SELECT payment_system_id, payment_month,
       count(*) FILTER (is_active) AS active_accounts,
       count(*) FILTER (is_active AND was_active) AS retained_accounts,
       count(*) FILTER (is_first) AS new_accounts,
       count(*) FILTER (providers_before = 0 AND NOT is_first) AS returned_accounts,
       count(*) FILTER (NOT was_active AND providers_before > 0) AS won_accounts,
       count(*) FILTER (NOT is_active AND providers_now > 0) AS lost_accounts,
       count(*) FILTER (providers_now = 0) AS lapsed_accounts,
       count(*) FILTER (is_active AND providers_now = 1) AS exclusive_accounts
FROM members
JOIN merchants USING (account_id, payment_month)
WHERE payment_month <= (SELECT max(payment_month) FROM used)
GROUP BY ALL
