SELECT sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount + platform_fee_amount)::DECIMAL(28, 2) AS provider_cost_plus_platform_revenue,
       (total_client_fees - provider_cost_plus_platform_revenue)::DECIMAL(28, 2) AS rounding_difference
FROM payments
WHERE status = 'succeeded' AND NOT is_deleted
