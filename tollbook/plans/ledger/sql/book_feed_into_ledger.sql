WITH incoming AS (
    SELECT * EXCLUDE (updated_at) REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1 AND amount IS NOT NULL
),
volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at) AS month,
           sum(if(counts AND status = 'succeeded' AND NOT is_deleted, amount, 0)) AS volume
    FROM (SELECT *, true AS counts FROM incoming
          UNION ALL BY NAME
          SELECT *, payment_id NOT IN (SELECT payment_id FROM incoming) AS counts FROM payments)
    GROUP BY ALL
    HAVING bool_or(payment_id IN (SELECT payment_id FROM incoming))
),
prices AS (
    SELECT v.*,
           (SELECT coalesce(max(monthly_pricing_id), 0) FROM payments)
               + row_number() OVER (ORDER BY payment_system_id, month) AS record_id,
           (SELECT first(provider_cost_rate ORDER BY min_monthly_volume, volume_tier_id)
            FROM payment_system_volume_tiers t
            WHERE t.payment_system_id = v.payment_system_id AND min_monthly_volume <= v.volume
              AND (max_monthly_volume IS NULL OR v.volume < max_monthly_volume)) AS cost_rate
    FROM volumes v
),
covered AS (
    SELECT p.*, s.tariff_id
    FROM incoming p
    JOIN subscriptions s
      ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
    QUALIFY row_number() OVER (PARTITION BY p.payment_id
                               ORDER BY s.valid_from DESC, s.subscription_id DESC) = 1
),
accepted AS (
    SELECT p.*, r.risk_surcharge_rate, c.client_fee_rate + r.risk_surcharge_rate AS client_fee_rate,
           if(p.payment_id IN (SELECT payment_id FROM payments), 'replaced', 'inserted') AS booking_action
    FROM covered p
    JOIN tariff_payment_conditions c USING (tariff_id, payment_system_id)
    JOIN account_risk_profiles r USING (account_id)
    JOIN prices m ON m.payment_system_id = p.payment_system_id AND m.month = date_trunc('month', p.created_at)
    WHERE p.amount >= 0 AND c.client_fee_rate + r.risk_surcharge_rate >= m.cost_rate
      AND c.client_fee_rate + r.risk_surcharge_rate < 1
),
priced AS (
    SELECT p.*, m.record_id, m.cost_rate,
           if(status = 'succeeded' AND NOT is_deleted, amount, 0)::DECIMAL(28, 2) AS charged
    FROM (SELECT * FROM accepted
          UNION ALL BY NAME
          SELECT *, 'repriced' AS booking_action FROM payments ANTI JOIN accepted USING (payment_id)) p
    JOIN prices m ON m.payment_system_id = p.payment_system_id AND m.month = date_trunc('month', p.created_at)
    WHERE m.cost_rate IS NOT NULL
)
SELECT payment_id, account_id, payment_system_id, tariff_id, record_id AS monthly_pricing_id, created_at,
       amount, client_fee_rate::DECIMAL(7, 6) AS client_fee_rate, cost_rate AS provider_cost_rate,
       risk_surcharge_rate, try_cast(client_fee_rate - cost_rate AS DECIMAL(7, 6)) AS platform_margin_rate,
       (charged * client_fee_rate)::DECIMAL(18, 2) AS client_fee_amount,
       (charged * cost_rate)::DECIMAL(18, 2) AS payment_system_fee_amount,
       (charged * client_fee_rate - charged * cost_rate)::DECIMAL(18, 2) AS platform_fee_amount,
       (charged - charged * client_fee_rate)::DECIMAL(18, 2) AS merchant_net_amount,
       status, is_deleted, booking_action
FROM priced
UNION ALL BY NAME
SELECT *, 'kept' AS booking_action FROM payments ANTI JOIN priced USING (payment_id)
