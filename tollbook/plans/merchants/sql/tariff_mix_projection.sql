WITH RECURSIVE periods AS (
    SELECT company_size, account_status, tariff_id,
           lead(tariff_id) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id) AS next_tariff_id
    FROM subscriptions
    JOIN accounts USING (account_id)
    JOIN tariffs USING (tariff_id)
),
chances AS (
    SELECT company_size, tariff_id, next_tariff_id,
           count(*) / sum(count(*)) OVER (PARTITION BY company_size, tariff_id) AS chance
    FROM periods
    WHERE next_tariff_id IS NOT NULL
    GROUP BY company_size, tariff_id, next_tariff_id
),
mix AS (
    SELECT company_size, 0 AS renewal, tariff_id, count(*)::DOUBLE AS members
    FROM periods
    WHERE next_tariff_id IS NULL AND account_status = 'active'
    GROUP BY ALL
    UNION ALL
    SELECT m.company_size, renewal + 1, coalesce(next_tariff_id, m.tariff_id), sum(members * coalesce(chance, 1))
    FROM mix m
    LEFT JOIN chances c ON c.company_size IS NOT DISTINCT FROM m.company_size AND c.tariff_id = m.tariff_id
    WHERE renewal < 12
    GROUP BY ALL
)
SELECT company_size, renewal, t.tariff_id,
       sum(if(mix.tariff_id = t.tariff_id, members, 0)) AS expected_accounts,
       expected_accounts * monthly_price AS expected_mrr
FROM mix, tariffs t
GROUP BY company_size, renewal, t.tariff_id, monthly_price
