WITH statements AS (
    SELECT account_id, date_trunc('month', created_at)::DATE AS statement_month,
           count(*) AS attempts,
           count(*) FILTER (status = 'succeeded') AS successful_payments,
           count(DISTINCT payment_system_id) FILTER (status = 'succeeded') AS payment_systems_used,
           coalesce(sum(amount) FILTER (status = 'succeeded'), 0)::DECIMAL(28, 2) AS gross_payment_volume,
           coalesce(sum(client_fee_amount) FILTER (status = 'succeeded'), 0)::DECIMAL(28, 2) AS total_client_fees,
           coalesce(sum(merchant_net_amount) FILTER (status = 'succeeded'), 0)::DECIMAL(28, 2) AS merchant_net_volume,
           coalesce(sum(amount) FILTER (status = 'refunded'), 0)::DECIMAL(28, 2) AS refunded_amount
    FROM payments
    SEMI JOIN accounts USING (account_id)
    WHERE NOT is_deleted
    GROUP BY ALL
)
SELECT *,
       (sum(merchant_net_volume) OVER (PARTITION BY account_id ORDER BY statement_month))::DECIMAL(28, 2)
           AS cumulative_net_volume
FROM statements
