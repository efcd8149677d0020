WITH latest AS (
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
covered AS (
    SELECT *, (SELECT max_by(tariff_id, (valid_from, subscription_id))
               FROM subscriptions s
               WHERE s.account_id = p.account_id AND valid_from <= p.created_at AND p.created_at < paid_till)
                  AS tariff_id
    FROM latest p
    WHERE status = 'succeeded' AND is_deleted IS NOT TRUE AND amount >= 0
),
months AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS successful_payments,
           count(*) - count(client_fee_rate + risk_surcharge_rate) AS held_payments,
           sum(amount)::DECIMAL(28, 2) AS monthly_volume,
           coalesce(sum((amount::DECIMAL(28, 2) * (client_fee_rate + risk_surcharge_rate))::DECIMAL(18, 2)),
                    0)::DECIMAL(28, 2) AS total_client_fees
    FROM covered
    LEFT JOIN tariff_payment_conditions USING (tariff_id, payment_system_id)
    LEFT JOIN account_risk_profiles USING (account_id)
    GROUP BY ALL
)
SELECT m.*, volume_tier_id, provider_cost_rate,
       (monthly_volume * provider_cost_rate)::DECIMAL(28, 2) AS total_provider_cost,
       (total_client_fees - total_provider_cost)::DECIMAL(28, 2) AS platform_transaction_revenue
FROM months m
LEFT JOIN payment_system_volume_tiers t
  ON t.payment_system_id = m.payment_system_id AND min_monthly_volume <= monthly_volume
 AND (max_monthly_volume IS NULL OR monthly_volume < max_monthly_volume)
QUALIFY row_number() OVER (PARTITION BY m.payment_system_id, pricing_month
                           ORDER BY min_monthly_volume, volume_tier_id) = 1
