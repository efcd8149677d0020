WITH moves AS (
    SELECT company_size,
           lag(tariff_id) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id) AS from_tariff_id,
           tariff_id AS to_tariff_id
    FROM subscriptions
    JOIN accounts USING (account_id)
),
counts AS (SELECT *, count(*) AS transitions FROM moves GROUP BY ALL)
SELECT *,
       (100 * transitions / nullif(sum(transitions) OVER (PARTITION BY company_size, from_tariff_id), 0))::DECIMAL(38, 10)::DECIMAL(18, 2)
           AS share_pct
FROM counts
