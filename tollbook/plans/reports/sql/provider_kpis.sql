WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted),
providers AS (
    SELECT payment_system_id, payment_system_name, provider_type,
           (100 * base_market_fee_rate)::DECIMAL(18, 3) AS base_market_fee_rate_pct,
           (SELECT count(*) FROM payments p WHERE p.payment_system_id = s.payment_system_id) AS all_attempts
    FROM payment_systems s
)
SELECT providers.*,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       (100 * count(payment_id) / nullif(any_value(all_attempts), 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS success_rate_pct,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_client_fee_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM providers
LEFT JOIN valid USING (payment_system_id)
GROUP BY ALL
ORDER BY gross_payment_volume DESC NULLS LAST, payment_system_id
