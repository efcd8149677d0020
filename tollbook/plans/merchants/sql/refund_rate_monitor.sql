WITH trailing_counts AS (
    SELECT DISTINCT account_id, created_at::DATE AS alert_date,
           count(*) OVER recent AS settled_payments,
           count(*) FILTER (status = 'refunded') OVER recent AS refunded_payments
    FROM payments
    WHERE NOT is_deleted AND status IN ('succeeded', 'refunded')
    WINDOW recent AS (PARTITION BY account_id ORDER BY created_at::DATE RANGE INTERVAL 89 DAY PRECEDING)
)
SELECT trailing_counts.*,
       (refunded_payments / settled_payments)::DECIMAL(38, 14)::DECIMAL(7, 6) AS observed_refund_rate,
       refund_rate AS expected_refund_rate
FROM trailing_counts
JOIN account_risk_profiles USING (account_id)
WHERE settled_payments >= 10 AND refunded_payments > 2 * refund_rate * settled_payments
