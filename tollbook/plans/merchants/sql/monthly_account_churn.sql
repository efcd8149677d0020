WITH lives AS (
    SELECT *,
           (SELECT sum(platform_fee_amount) FROM payments p
            WHERE p.account_id = a.account_id AND status = 'succeeded' AND NOT is_deleted
              AND date_diff('month', p.created_at, a.closed_at) BETWEEN 1 AND 12) AS last_year
    FROM accounts a
    WHERE closed_at IS NULL OR closed_at > created_at
),
months AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))::DATE AS churn_month
    FROM lives
),
states AS (
    SELECT *,
           created_at < churn_month AND (closed_at IS NULL OR closed_at >= churn_month) AS was_open,
           date_trunc('month', created_at) = churn_month AS opens,
           date_trunc('month', closed_at) = churn_month AS closes
    FROM months
)
SELECT churn_month, company_size,
       count(*) FILTER (was_open) AS opening_accounts,
       count(*) FILTER (opens) AS new_accounts,
       count(*) FILTER (closes) AS closed_accounts,
       (100 * count(*) FILTER (was_open AND closes) / nullif(opening_accounts, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS churn_rate_pct,
       coalesce(sum(last_year) FILTER (closes), 0)::DECIMAL(28, 2) AS lost_revenue
FROM states
GROUP BY churn_month, company_size
