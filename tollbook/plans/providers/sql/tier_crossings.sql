WITH versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY payment_id ORDER BY updated_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM payment_attempts)
    UNION ALL BY NAME
    SELECT *, created_at AS updated_at,
           (SELECT min(a.updated_at) FROM payment_attempts a WHERE a.payment_id = p.payment_id) AS replaced_at
    FROM payments p
),
counted AS (
    SELECT *, date_trunc('month', created_at)::DATE AS pricing_month,
           updated_at::DATE AS recorded_on, replaced_at::DATE AS replaced_on
    FROM versions
    WHERE status = 'succeeded' AND is_deleted IS NOT TRUE AND amount >= 0
),
days AS (
    SELECT DISTINCT payment_system_id, pricing_month, unnest([recorded_on, replaced_on]) AS entered_on
    FROM counted
),
standings AS (
    SELECT d.*, count(amount) AS successful_payments,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monthly_volume
    FROM days d
    LEFT JOIN counted v
      ON v.payment_system_id = d.payment_system_id AND v.pricing_month = d.pricing_month
     AND recorded_on <= entered_on AND entered_on < coalesce(replaced_on, 'infinity')
    WHERE entered_on IS NOT NULL
    GROUP BY ALL
),
tiered AS (
    SELECT s.*, volume_tier_id, provider_cost_rate
    FROM standings s
    LEFT JOIN payment_system_volume_tiers t
      ON t.payment_system_id = s.payment_system_id AND successful_payments > 0
     AND min_monthly_volume <= monthly_volume
     AND (max_monthly_volume IS NULL OR monthly_volume < max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY s.payment_system_id, pricing_month, entered_on
                               ORDER BY min_monthly_volume, volume_tier_id) = 1
),
compared AS (
    SELECT *, lag(volume_tier_id) OVER earlier AS previous_tier_id,
           (lag(monthly_volume) OVER earlier
            * (provider_cost_rate - lag(provider_cost_rate) OVER earlier))::DECIMAL(28, 2) AS tier_true_up
    FROM tiered
    WINDOW earlier AS (PARTITION BY payment_system_id, pricing_month ORDER BY entered_on)
)
SELECT payment_system_id, pricing_month, entered_on,
       lead(entered_on) OVER (PARTITION BY payment_system_id, pricing_month ORDER BY entered_on) AS left_on,
       successful_payments, monthly_volume, volume_tier_id, provider_cost_rate, previous_tier_id,
       tier_true_up, entered_on > last_day(pricing_month) AS after_month_end
FROM compared
WHERE volume_tier_id IS DISTINCT FROM previous_tier_id
