WITH months AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS start,
           start + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS instant
),
prices AS (
    SELECT account_id, start, coalesce(monthly_price, 0) AS price
    FROM months
    JOIN subscriptions ON valid_from <= instant AND instant < paid_till
    LEFT JOIN tariffs USING (tariff_id)
    QUALIFY row_number() OVER (PARTITION BY account_id, start ORDER BY valid_from DESC, subscription_id DESC) = 1
),
carried AS (SELECT account_id, start + INTERVAL 1 MONTH AS start, price FROM prices),
changes AS (
    SELECT start, coalesce(carried.price, 0) AS was, coalesce(prices.price, 0) AS pays
    FROM prices
    FULL JOIN carried USING (account_id, start)
)
SELECT start::DATE AS revenue_month,
       coalesce(sum(was), 0)::DECIMAL(28, 2) AS opening_mrr,
       coalesce(sum(pays - was) FILTER (was = 0), 0)::DECIMAL(28, 2) AS new_mrr,
       coalesce(sum(pays - was) FILTER (was <> 0 AND pays <> 0 AND pays > was), 0)::DECIMAL(28, 2) AS expansion_mrr,
       coalesce(sum(pays - was) FILTER (was <> 0 AND pays <> 0 AND pays < was), 0)::DECIMAL(28, 2) AS contraction_mrr,
       coalesce(sum(pays - was) FILTER (was <> 0 AND pays = 0), 0)::DECIMAL(28, 2) AS lost_mrr,
       coalesce(sum(pays), 0)::DECIMAL(28, 2) AS closing_mrr
FROM months
LEFT JOIN changes USING (start)
WHERE start >= DATE '2022-01-01'
GROUP BY ALL
