-- With the default cost assumptions.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH))::DATE
               AS revenue_month
    FROM payments
),
margins AS (
    SELECT date_trunc('month', created_at)::DATE AS revenue_month, sum(platform_fee_amount) AS margin
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
fees AS (
    SELECT revenue_month,
           sum(monthly_price * (least(paid_till::DATE, last_day(revenue_month) + 1)
                                - greatest(valid_from::DATE, revenue_month))) AS price_days
    FROM subscriptions
    JOIN tariffs USING (tariff_id)
    JOIN months ON valid_from::DATE <= last_day(revenue_month) AND revenue_month < paid_till::DATE
    WHERE valid_from < paid_till
    GROUP BY ALL
),
revenue AS (
    SELECT revenue_month,
           coalesce(margin, 0)::DECIMAL(28, 2) AS transaction_revenue,
           (coalesce(price_days, 0) / day(last_day(revenue_month)))::DECIMAL(38, 5)::DECIMAL(28, 2) AS subscription_revenue,
           (transaction_revenue + subscription_revenue)::DECIMAL(28, 2) AS total_revenue
    FROM months
    LEFT JOIN margins USING (revenue_month)
    LEFT JOIN fees USING (revenue_month)
),
exposure AS (
    SELECT date_trunc('month', created_at)::DATE AS revenue_month, account_id,
           (status = 'succeeded' AND NOT is_deleted)::INT AS valid,
           valid * amount::DECIMAL(28, 2) AS volume,
           greatest(0, least(1, coalesce(chargeback_rate, 0.01))) AS chargebacks,
           greatest(0, least(1, coalesce(risk_score, 0.25))) AS score
    FROM payments
    LEFT JOIN account_risk_profiles USING (account_id)
),
statement AS (
    SELECT revenue.*,
           coalesce(sum(volume * chargebacks) * 0.10, 0)::DECIMAL(28, 2) AS chargeback_losses,
           coalesce(sum(valid * chargebacks) * 1500, 0)::DECIMAL(28, 2) AS dispute_fees,
           coalesce(sum(volume * score) * 0.002, 0)::DECIMAL(28, 2) AS fraud_losses,
           (5 * count(valid) + 300 * count(DISTINCT account_id))::DECIMAL(28, 2) AS operating_costs
    FROM revenue
    LEFT JOIN exposure USING (revenue_month)
    GROUP BY ALL
)
SELECT *,
       (chargeback_losses + dispute_fees + fraud_losses + operating_costs)::DECIMAL(28, 2) AS total_costs,
       (total_revenue - total_costs)::DECIMAL(28, 2) AS net_profit,
       (100 * net_profit / nullif(total_revenue, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS net_margin_pct
FROM statement
ORDER BY revenue_month
