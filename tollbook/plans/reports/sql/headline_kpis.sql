WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted),
ranked AS (SELECT amount, row_number() OVER (ORDER BY amount) AS place, count(*) OVER () AS n FROM valid),
middle AS (
    SELECT (sum(amount) / nullif(count(*), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS median
    FROM ranked
    WHERE place IN ((n + 1) // 2, n // 2 + 1)
)
SELECT count(*) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       count(DISTINCT payment_system_id) AS payment_systems_used,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       (SELECT median FROM middle) AS median_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(merchant_net_amount)::DECIMAL(28, 2) AS merchant_net_volume,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_client_fee_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM valid
