SELECT account_id, risk_level,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       sum(amount::DECIMAL(28, 2) * p.risk_surcharge_rate)::DECIMAL(28, 2) AS risk_surcharge_revenue,
       sum(amount::DECIMAL(28, 2) * chargeback_rate)::DECIMAL(28, 2) AS expected_chargeback_loss,
       risk_surcharge_revenue >= expected_chargeback_loss AS is_covered,
       (sum(platform_fee_amount) - expected_chargeback_loss)::DECIMAL(28, 2) AS risk_adjusted_revenue
FROM payments p
JOIN account_risk_profiles USING (account_id)
WHERE status = 'succeeded' AND NOT is_deleted
GROUP BY account_id, risk_level
