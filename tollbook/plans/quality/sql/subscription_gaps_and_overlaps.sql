WITH periods AS (
    SELECT *, max(paid_till) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM subscriptions
    WHERE paid_till > valid_from
),
seams AS (
    SELECT subscription_id, account_id, 'gap' AS kind, covered AS starts_at, valid_from AS ends_at
    FROM periods
    WHERE valid_from > covered
    UNION ALL
    SELECT subscription_id, account_id, 'overlap', valid_from, least(covered, paid_till)
    FROM periods
    WHERE valid_from < covered
)
SELECT s.*, count(payment_id) AS payments_affected
FROM seams s
LEFT JOIN payments p ON p.account_id = s.account_id AND starts_at <= created_at AND created_at < ends_at
GROUP BY ALL
