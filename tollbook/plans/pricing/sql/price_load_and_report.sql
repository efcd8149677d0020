WITH latest AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS monthly_volume
    FROM latest
    WHERE status = 'succeeded' AND NOT is_deleted AND amount >= 0
    GROUP BY ALL
),
tiered AS (
    SELECT v.*, t.* EXCLUDE (payment_system_id)
    FROM volumes v
    JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.monthly_volume
     AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
pricing AS (
    SELECT row_number() OVER (ORDER BY payment_system_id, pricing_month) AS monthly_pricing_id,
           payment_system_id, pricing_month, monthly_volume, volume_tier_id, provider_cost_rate
    FROM tiered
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
    SELECT p.*, m.monthly_pricing_id, m.provider_cost_rate, r.risk_surcharge_rate,
           try_cast(c.client_fee_rate + r.risk_surcharge_rate AS DECIMAL(7, 6)) AS client_fee_rate,
           if(p.status = 'succeeded' AND NOT p.is_deleted, p.amount, 0)::DECIMAL(28, 2) AS charged
    FROM covered p
    JOIN pricing m
      ON m.payment_system_id = p.payment_system_id AND m.pricing_month = date_trunc('month', p.created_at)::DATE
    JOIN tariff_payment_conditions c
      ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
    JOIN account_risk_profiles r ON r.account_id = p.account_id
),
priced AS (
    SELECT payment_id, account_id, payment_system_id, tariff_id, monthly_pricing_id, created_at,
           amount, client_fee_rate, provider_cost_rate, risk_surcharge_rate,
           (charged * client_fee_rate)::DECIMAL(18, 2) AS client_fee_amount,
           (charged * provider_cost_rate)::DECIMAL(18, 2) AS payment_system_fee_amount,
           (charged * client_fee_rate - charged * provider_cost_rate)::DECIMAL(18, 2) AS platform_fee_amount,
           (charged - charged * client_fee_rate)::DECIMAL(18, 2) AS merchant_net_amount,
           status, is_deleted
    FROM rated
    WHERE amount >= 0 AND client_fee_rate >= provider_cost_rate
),
valid AS (SELECT * FROM priced WHERE status = 'succeeded' AND NOT is_deleted),
months AS (SELECT date_trunc('month', created_at)::DATE AS payment_month, count(*) AS all_attempts FROM priced GROUP BY ALL)
SELECT payment_month, all_attempts,
       count(payment_id) AS successful_payments,
       count(DISTINCT account_id) AS transacting_accounts,
       sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
       sum(client_fee_amount)::DECIMAL(28, 2) AS total_client_fees,
       sum(payment_system_fee_amount)::DECIMAL(28, 2) AS total_provider_cost,
       sum(platform_fee_amount)::DECIMAL(28, 2) AS platform_transaction_revenue,
       sum(merchant_net_amount)::DECIMAL(28, 2) AS merchant_net_volume,
       (100 * sum(platform_fee_amount) / nullif(sum(amount), 0))::DECIMAL(38, 10)::DECIMAL(18, 3) AS weighted_platform_margin_rate_pct
FROM months
LEFT JOIN valid ON payment_month = date_trunc('month', created_at)::DATE
GROUP BY ALL
ORDER BY payment_month
