WITH lives AS (
    SELECT *, coalesce(closed_at, TIMESTAMP '2026-07-01') AS ends_at,
           (epoch_us(ends_at) - epoch_us(created_at)) // 1000000 AS seconds,
           [created_at, created_at + to_seconds(seconds * 30 // 100), created_at + to_seconds(seconds * 70 // 100), ends_at]
               AS edges
    FROM accounts
),
periods AS (SELECT *, unnest([1, 2, 3]) AS period_no FROM lives WHERE seconds >= 4)
SELECT account_id, period_no, edges[period_no] AS valid_from, edges[period_no + 1] AS paid_till,
       if(period_no = 3 AND account_status = 'active', 'active', 'expired') AS status
FROM periods
