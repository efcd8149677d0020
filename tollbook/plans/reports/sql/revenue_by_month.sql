SELECT strftime(created_at, '%Y-%m') AS payment_month,
       count(*) AS successful_payments,
       count(DISTINCT account_id) AS unique_clients,
       sum(amount)::DECIMAL(28, 2) AS gross_revenue,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_commission,
       (sum(amount) - sum(client_fee_amount))::DECIMAL(28, 2) AS net_revenue
FROM payments
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY ALL
ORDER BY payment_month
