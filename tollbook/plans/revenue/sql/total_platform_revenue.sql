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
)
SELECT * FROM revenue
