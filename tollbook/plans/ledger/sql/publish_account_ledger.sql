WITH assigned AS (
    SELECT p.*, s.subscription_id, p.status = 'succeeded' AND NOT p.is_deleted AS valid
    FROM payments p
    LEFT JOIN subscriptions s
      ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
    QUALIFY row_number() OVER (PARTITION BY p.payment_id
                               ORDER BY s.valid_from DESC, s.subscription_id DESC) = 1
)
SELECT coalesce(s.account_id, p.account_id) AS account_id, s.subscription_id, s.tariff_id,
       count(payment_id) AS all_attempts,
       min(created_at) AS first_payment_at,
       max(created_at) AS last_payment_at,
       count(*) FILTER (valid) AS successful_payments,
       coalesce(sum(amount) FILTER (valid), 0)::DECIMAL(28, 2) AS gross_payment_volume,
       coalesce(sum(platform_fee_amount) FILTER (valid), 0)::DECIMAL(28, 2)
           AS platform_transaction_revenue
FROM subscriptions s
FULL JOIN assigned p ON p.subscription_id = s.subscription_id
GROUP BY 1, 2, 3
