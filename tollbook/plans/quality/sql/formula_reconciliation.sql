WITH errors AS (
    SELECT status = 'succeeded' AND NOT is_deleted AS valid,
           client_fee_amount - payment_system_fee_amount - platform_fee_amount AS split_error,
           amount - client_fee_amount - merchant_net_amount AS net_error,
           client_fee_rate - provider_cost_rate - platform_margin_rate AS margin_error,
           [client_fee_amount, payment_system_fee_amount, platform_fee_amount, merchant_net_amount] AS money
    FROM payments
)
SELECT count(*) FILTER (abs(split_error) > 0.01) AS invalid_fee_split_rows,
       count(*) FILTER (valid AND abs(net_error) > 0.01) AS invalid_merchant_net_rows,
       count(*) FILTER (abs(margin_error) > 0.000001) AS invalid_margin_rate_rows,
       count(*) FILTER (NOT valid AND money <> [0, 0, 0, 0]) AS non_successful_rows_with_money
FROM errors
