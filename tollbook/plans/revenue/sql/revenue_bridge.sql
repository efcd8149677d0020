-- In whole cents, because DuckDB divides decimals in floating point.
WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS payment_month,
           (100 * sum(amount))::HUGEINT AS volume,
           (100 * sum(platform_fee_amount))::HUGEINT AS revenue
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
)
SELECT cur.payment_month,
       ((cur.revenue - old.revenue) * 0.01)::DECIMAL(28, 2) AS revenue_change,
       ((10 * (cur.volume - old.volume) * old.revenue // nullif(old.volume, 0)) * 0.001)::DECIMAL(28, 2)
           AS volume_effect,
       (revenue_change - volume_effect)::DECIMAL(28, 2) AS margin_effect
FROM months cur
JOIN months old ON old.payment_month + INTERVAL 1 MONTH = cur.payment_month
