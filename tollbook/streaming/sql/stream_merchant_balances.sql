WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
covered AS (
    SELECT p.*, s.tariff_id
    FROM latest p
    LEFT JOIN subscriptions s
      ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
    QUALIFY row_number() OVER (PARTITION BY p.payment_id
                               ORDER BY s.valid_from DESC, s.subscription_id DESC) = 1
),
rated AS (
    SELECT p.account_id, c.client_fee_rate + r.risk_surcharge_rate AS rate,
           if(rate IS NOT NULL AND amount >= 0, amount, NULL)::DECIMAL(28, 2) AS priced
    FROM covered p
    LEFT JOIN tariff_payment_conditions c USING (tariff_id, payment_system_id)
    LEFT JOIN account_risk_profiles r USING (account_id)
    WHERE status = 'succeeded' AND NOT is_deleted AND p.account_id IS NOT NULL
)
SELECT account_id,
       count(priced) AS priced_payments,
       count(*) - count(priced) AS held_payments,
       coalesce(sum(priced), 0)::DECIMAL(28, 2) AS gross_payment_volume,
       coalesce(sum((priced * rate)::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS total_client_fees,
       coalesce(sum((priced - priced * rate)::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS payout_balance
FROM rated
GROUP BY ALL
