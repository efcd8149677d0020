WITH sightings AS (
    SELECT DISTINCT unnest([payment_system_id, NULL]) AS payment_system_id, account_id,
           created_at::DATE AS seen_on
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
),
aged AS (
    SELECT *, unnest(range(30))::INT AS age FROM sightings
)
SELECT payment_system_id, seen_on + age AS activity_date,
       count(DISTINCT account_id) FILTER (age < 1) AS active_accounts_1d,
       count(DISTINCT account_id) FILTER (age < 7) AS active_accounts_7d,
       count(DISTINCT account_id) AS active_accounts_30d
FROM aged
WHERE activity_date <= (SELECT max(seen_on) FROM sightings)
GROUP BY ALL
