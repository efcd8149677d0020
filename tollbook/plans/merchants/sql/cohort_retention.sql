WITH valid AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY account_id))::DATE AS cohort_month
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_accounts,
           sum(platform_fee_amount) FILTER (date_diff('month', cohort_month, created_at) = 0) AS first_revenue
    FROM valid
    GROUP BY cohort_month
),
ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(created_at) FROM valid))))::INT
                  AS months_since
    FROM cohorts
)
SELECT a.cohort_month, months_since, cohort_accounts,
       count(DISTINCT account_id) AS active_accounts,
       coalesce(sum(platform_fee_amount), 0)::DECIMAL(28, 2) AS platform_revenue,
       (100 * active_accounts / nullif(cohort_accounts, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS account_retention_pct,
       (100 * platform_revenue / nullif(first_revenue, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS revenue_retention_pct
FROM ages a
LEFT JOIN valid v ON v.cohort_month = a.cohort_month AND date_diff('month', v.cohort_month, created_at) = months_since
GROUP BY a.cohort_month, months_since, cohort_accounts, first_revenue
