WITH levels AS (
    SELECT risk_level, count(*) AS accounts_in_profile,
           (sum(risk_score) / count(*))::DECIMAL(38, 12)::DECIMAL(7, 4) AS average_risk_score,
           (100 * sum(chargeback_rate) / nullif(count(*), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS average_chargeback_rate_pct,
           (100 * sum(refund_rate) / nullif(count(*), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS average_refund_rate_pct,
           (100 * sum(risk_surcharge_rate) / nullif(count(*), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS configured_risk_surcharge_pct
    FROM account_risk_profiles
    GROUP BY ALL
),
valid AS (
    SELECT payments.*, risk_level, amount::DECIMAL(28, 2) * payments.risk_surcharge_rate AS surcharge
    FROM payments
    JOIN account_risk_profiles USING (account_id)
    WHERE status = 'succeeded' AND NOT is_deleted
)
SELECT risk_level, accounts_in_profile,
       nullif(count(DISTINCT account_id), 0) AS transacting_accounts,
       nullif(count(payment_id), 0) AS successful_payments,
       levels.* EXCLUDE (risk_level, accounts_in_profile),
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       (sum(amount) / nullif(count(amount), 0))::DECIMAL(38, 7)::DECIMAL(18, 2) AS average_payment_amount,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(surcharge)::DECIMAL(28, 2) AS risk_surcharge_revenue,
       sum(platform_fee_amount - surcharge)::DECIMAL(28, 2) AS base_margin_revenue,
       (100 * sum(client_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_effective_client_fee_rate_pct,
       (100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_provider_cost_rate_pct,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM levels
LEFT JOIN valid USING (risk_level)
GROUP BY 1, 2, 5, 6, 7, 8
ORDER BY list_position(['low', 'medium', 'high'], risk_level) NULLS LAST, risk_level
