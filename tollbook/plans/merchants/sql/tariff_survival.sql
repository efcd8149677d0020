WITH observed AS (
    SELECT *, least(closed_at, TIMESTAMP '2026-07-01') AS horizon FROM accounts
),
edges AS (
    SELECT DISTINCT account_id, least(edge, horizon) AS starts
    FROM (SELECT account_id, unnest([valid_from, paid_till]) AS edge FROM subscriptions)
    JOIN observed USING (account_id)
),
stretches AS (
    SELECT account_id, starts, lead(starts) OVER (PARTITION BY account_id ORDER BY starts) AS ends,
           (SELECT max_by(tariff_id, (valid_from, subscription_id))
            FROM subscriptions s
            WHERE s.account_id = e.account_id AND valid_from <= starts AND starts < paid_till)
               AS tariff_id
    FROM edges e
),
marked AS (
    SELECT *, tariff_id IS DISTINCT FROM lag(tariff_id) OVER (PARTITION BY account_id ORDER BY starts)
                  AS opens
    FROM stretches
    WHERE ends IS NOT NULL
),
spells AS (
    SELECT account_id, spell, tariff_id, monthly_price, min(starts) AS starts, max(ends) AS ends
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY starts) AS spell FROM marked)
    JOIN tariffs USING (tariff_id)
    GROUP BY ALL
),
ended AS (
    SELECT company_size, s.tariff_id,
           ((epoch_us(s.ends) - epoch_us(s.starts) + 86399999999) // 86400000000)::INT AS duration_days,
           CASE WHEN s.ends = closed_at THEN 'closure'
                WHEN n.monthly_price > s.monthly_price THEN 'upgrade'
                WHEN n.monthly_price < s.monthly_price THEN 'downgrade' END AS ending
    FROM spells s
    JOIN accounts USING (account_id)
    LEFT JOIN spells n ON n.account_id = s.account_id AND n.starts = s.ends
),
days AS (
    SELECT company_size, tariff_id, duration_days,
           sum(count(*)) OVER (PARTITION BY company_size, tariff_id ORDER BY duration_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (ending = 'upgrade') AS upgrades,
           count(*) FILTER (ending = 'downgrade') AS downgrades,
           count(*) FILTER (ending = 'closure') AS closures,
           count(*) FILTER (ending IS NULL) AS censored
    FROM ended
    GROUP BY 1, 2, 3
),
curves AS (
    SELECT *, 1 - (upgrades + downgrades + closures) / at_risk AS stays,
           coalesce(product(stays) OVER (PARTITION BY company_size, tariff_id ORDER BY duration_days
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS arrived
    FROM days
)
SELECT * EXCLUDE (stays, arrived), arrived * stays AS stay_probability,
       sum(arrived * upgrades / at_risk) OVER so_far AS upgrade_probability,
       sum(arrived * downgrades / at_risk) OVER so_far AS downgrade_probability,
       sum(arrived * closures / at_risk) OVER so_far AS closure_probability
FROM curves
WINDOW so_far AS (PARTITION BY company_size, tariff_id ORDER BY duration_days)
