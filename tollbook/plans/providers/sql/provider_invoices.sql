WITH versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY payment_id ORDER BY updated_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM payment_attempts)
    UNION ALL BY NAME
    SELECT *, created_at AS updated_at,
           (SELECT min(a.updated_at) FROM payment_attempts a WHERE a.payment_id = p.payment_id) AS replaced_at
    FROM payments p
),
counted AS (
    SELECT *, date_trunc('month', created_at)::DATE AS pricing_month
    FROM versions
    WHERE status = 'succeeded' AND is_deleted IS NOT TRUE AND amount >= 0
),
closes AS (
    SELECT DISTINCT payment_system_id, pricing_month,
           last_day(greatest(pricing_month, recorded_at::DATE - 5)) + 6 AS closes_on
    FROM (SELECT *, unnest([updated_at, replaced_at]) AS recorded_at FROM counted)
    WHERE recorded_at IS NOT NULL
),
standings AS (
    SELECT c.*, count(amount) AS payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monthly_volume
    FROM closes c
    LEFT JOIN counted v
      ON v.payment_system_id = c.payment_system_id AND v.pricing_month = c.pricing_month
     AND updated_at < closes_on AND closes_on <= coalesce(replaced_at, 'infinity')
    GROUP BY ALL
),
tiered AS (
    SELECT s.*, volume_tier_id, provider_cost_rate,
           coalesce(monthly_volume * provider_cost_rate, 0)::DECIMAL(28, 2) AS cost
    FROM standings s
    LEFT JOIN payment_system_volume_tiers t
      ON t.payment_system_id = s.payment_system_id AND payments > 0 AND min_monthly_volume <= monthly_volume
     AND (max_monthly_volume IS NULL OR monthly_volume < max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY s.payment_system_id, pricing_month, closes_on
                               ORDER BY min_monthly_volume, volume_tier_id) = 1
),
compared AS (
    SELECT *, payments - lag(payments, 1, 0) OVER earlier AS payments_change,
           lag(monthly_volume, 1, 0) OVER earlier AS billed_volume, lag(cost, 1, 0) OVER earlier AS billed,
           coalesce(billed_volume * provider_cost_rate, 0)::DECIMAL(28, 2) AS recosted
    FROM tiered
    WINDOW earlier AS (PARTITION BY payment_system_id, pricing_month ORDER BY closes_on)
)
SELECT payment_system_id, pricing_month, closes_on,
       IF(closes_on = last_day(pricing_month) + 6, 'invoice', 'adjustment') AS line_type,
       payments_change, monthly_volume - billed_volume AS volume_change, monthly_volume,
       volume_tier_id, provider_cost_rate,
       cost - recosted AS volume_cost, recosted - billed AS tier_true_up, cost - billed AS amount_due
FROM compared
WHERE payments_change <> 0 OR volume_change <> 0
