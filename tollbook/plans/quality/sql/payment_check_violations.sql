WITH verdicts AS (
    SELECT p.account_id IS NOT NULL AS account_id,
           p.amount >= 0 AS amount,
           p.client_fee_amount >= 0 AS client_fee_amount,
           p.payment_system_fee_amount >= 0 AS payment_system_fee_amount,
           p.platform_fee_amount >= 0 AS platform_fee_amount,
           p.merchant_net_amount >= 0 AS merchant_net_amount,
           floor(p.client_fee_rate) = 0 AS client_fee_rate,
           floor(p.provider_cost_rate) = 0 AS provider_cost_rate,
           floor(p.risk_surcharge_rate) = 0 AS risk_surcharge_rate,
           p.status IN ('succeeded', 'failed', 'refunded', 'pending') AS status,
           p.client_fee_rate >= p.provider_cost_rate AS rate_covers_cost,
           p.client_fee_amount >= p.payment_system_fee_amount AS fee_covers_cost,
           p.client_fee_amount - p.payment_system_fee_amount - p.platform_fee_amount BETWEEN -0.01 AND 0.01 AS fee_split,
           (p.status = 'succeeded' AND NOT p.is_deleted)
               OR [p.client_fee_amount, p.payment_system_fee_amount, p.platform_fee_amount, p.merchant_net_amount] = [0, 0, 0, 0]
               AS zero_unless_valid
    FROM payments p
)
UNPIVOT (SELECT count(nullif(COLUMNS(*), true)) FROM verdicts) ON COLUMNS(*) INTO NAME rule VALUE violations
