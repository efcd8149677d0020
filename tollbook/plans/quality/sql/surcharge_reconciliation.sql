WITH errors AS (
    SELECT abs(p.client_fee_rate - c.client_fee_rate - p.risk_surcharge_rate) AS error
    FROM payments p
    JOIN tariff_payment_conditions c USING (tariff_id, payment_system_id)
)
SELECT count(*) AS checked_rows,
       count(*) FILTER (error > 0.000001) AS invalid_risk_surcharge_rows,
       max(error)::DECIMAL(7, 6) AS maximum_rate_difference
FROM errors
