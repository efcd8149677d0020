WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted AND account_id IS NOT NULL),
merchants AS (
    SELECT account_id, count(*) AS payments,
           (date_diff('month', min(created_at), max(created_at)) + 1)::INT AS billed_months,
           last(tariff_id ORDER BY created_at, payment_id) AS current_tariff_id
    FROM valid
    GROUP BY ALL
),
costs AS (
    SELECT account_id, t.tariff_id, t.is_active,
           (billed_months * monthly_price + sum(amount::DECIMAL(28, 2) * c.client_fee_rate))::DECIMAL(28, 2) AS cost
    FROM valid
    JOIN merchants USING (account_id)
    JOIN tariff_payment_conditions c USING (payment_system_id)
    JOIN tariffs t ON t.tariff_id = c.tariff_id
    GROUP BY account_id, t.tariff_id, t.is_active, billed_months, monthly_price, payments
    HAVING count(*) = payments
),
best AS (
    FROM costs WHERE is_active QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY cost, tariff_id) = 1
)
SELECT m.account_id, billed_months, current_tariff_id, paid.cost AS current_cost,
       best.tariff_id AS best_tariff_id, best.cost AS best_cost,
       (paid.cost - best.cost)::DECIMAL(28, 2) AS saving
FROM merchants m
LEFT JOIN costs paid ON paid.account_id = m.account_id AND paid.tariff_id = current_tariff_id
LEFT JOIN best ON best.account_id = m.account_id
