WITH versions AS (SELECT DISTINCT *, status = 'pending' AND is_deleted IS NOT TRUE AS is_open FROM payment_attempts),
opened AS (
    FROM versions WHERE is_open QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at) = 1
),
spells AS (
    SELECT o.payment_id, o.payment_system_id, o.updated_at AS pending_since,
           v.updated_at AS resolved_at, v.status AS resolved_status
    FROM opened o
    LEFT JOIN versions v ON v.payment_id = o.payment_id AND NOT v.is_open AND v.updated_at > o.updated_at
    QUALIFY row_number() OVER (PARTITION BY o.payment_id ORDER BY v.updated_at) = 1
)
SELECT *
FROM spells
WHERE coalesce(resolved_at, (SELECT max(updated_at) FROM payment_attempts)) > pending_since + INTERVAL 24 HOUR
