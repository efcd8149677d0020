WITH links AS (
    SELECT *,
           (lag(status) OVER earlier = 'failed' AND lag(created_at) OVER earlier >= created_at - INTERVAL 30 MINUTE)
               IS NOT TRUE AS starts_chain
    FROM payments
    WHERE NOT is_deleted AND account_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY account_id, amount ORDER BY created_at, payment_id)
),
numbered AS (
    SELECT *, sum(starts_chain::INT) OVER (PARTITION BY account_id, amount ORDER BY created_at, payment_id) AS chain
    FROM links
),
chains AS (
    SELECT account_id, amount,
           list(payment_id ORDER BY created_at, payment_id) AS ids,
           list(payment_system_id ORDER BY created_at, payment_id) AS providers,
           list(status ORDER BY created_at, payment_id) AS statuses
    FROM numbered
    GROUP BY account_id, amount, chain
)
SELECT ids[1] AS first_payment_id, account_id, amount, len(ids) AS attempts,
       providers[1] AS first_payment_system_id, providers[-1] AS last_payment_system_id,
       CASE WHEN statuses[-1] <> 'succeeded' THEN 'not_recovered'
            WHEN providers[1] = providers[-1] THEN 'same_provider'
            ELSE 'other_provider' END AS outcome
FROM chains
WHERE statuses[1] = 'failed'
