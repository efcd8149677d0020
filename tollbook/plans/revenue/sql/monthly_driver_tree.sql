WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS payment_month,
           sum(platform_fee_amount)::DOUBLE AS revenue,
           sum(amount)::DOUBLE AS volume,
           count(DISTINCT account_id)::DOUBLE AS accounts,
           count(*) / nullif(count(DISTINCT account_id), 0) AS payments_per_account,
           sum(amount) / count(*) AS average_payment,
           100 * sum(platform_fee_amount) / nullif(sum(amount), 0) AS margin_rate,
           100 * sum(client_fee_amount) / nullif(sum(amount), 0) AS client_rate,
           100 * sum(payment_system_fee_amount) / nullif(sum(amount), 0) AS provider_rate
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
metrics AS (FROM months UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(* EXCLUDE (payment_month)))))
SELECT cur.payment_month, cur.metric,
       round(old.figure, 9)::VARCHAR::DECIMAL(28, 3) AS previous_value,
       round(cur.figure, 9)::VARCHAR::DECIMAL(28, 3) AS current_value,
       if(cur.metric LIKE '%rate',
          (cur.figure - old.figure)::DECIMAL(38, 10)::DECIMAL(28, 3),
          (100 * (cur.figure - old.figure) / nullif(old.figure, 0))::DECIMAL(38, 10)::DECIMAL(18, 2)) AS change,
       if(cur.metric LIKE '%rate', 'points', 'percent') AS change_unit
FROM metrics cur
JOIN metrics old ON old.metric = cur.metric AND old.payment_month + INTERVAL 1 MONTH = cur.payment_month
