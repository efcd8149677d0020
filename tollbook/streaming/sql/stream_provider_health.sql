WITH decided AS (
    SELECT DISTINCT * FROM payment_attempts WHERE status IN ('succeeded', 'failed') AND is_deleted IS NOT TRUE
),
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, updated_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM decided
)
SELECT payment_system_id, window_start,
       count(*) AS outcomes,
       count(*) FILTER (status = 'failed') AS failures,
       (100 * failures / nullif(outcomes, 0))::DECIMAL(38, 10)::DECIMAL(18, 2) AS failure_rate_pct,
       failures >= 3 AND 2 * failures >= outcomes AS alert
FROM windows
GROUP BY payment_system_id, window_start
