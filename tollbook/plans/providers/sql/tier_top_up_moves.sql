WITH volumes AS (
    SELECT payment_system_id, date_trunc('month', created_at)::DATE AS pricing_month,
           count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS monthly_volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
tiered AS (
    SELECT v.*, t.* EXCLUDE (payment_system_id)
    FROM volumes v
    JOIN payment_system_volume_tiers t
      ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume <= v.monthly_volume
     AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
    QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                               ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
standings AS (
    SELECT payment_system_id, pricing_month, monthly_volume, base_market_fee_rate AS market,
           monthly_volume * (base_market_fee_rate - provider_cost_rate) AS worth,
           (SELECT min(t.min_monthly_volume) FROM payment_system_volume_tiers t
            WHERE t.payment_system_id = m.payment_system_id AND t.min_monthly_volume > m.monthly_volume) AS goal
    FROM tiered m
    JOIN payment_systems USING (payment_system_id)
),
moves AS (
    SELECT taker.*, donor.payment_system_id AS donor_id, donor.market AS donor_market, donor.worth AS donor_worth,
           (taker.goal - taker.monthly_volume)::DECIMAL(28, 2) AS shifted_volume,
           (donor.monthly_volume - shifted_volume)::DECIMAL(28, 2) AS remaining
    FROM standings taker
    JOIN standings donor ON donor.pricing_month = taker.pricing_month AND donor.payment_system_id <> taker.payment_system_id
),
priced AS (
    SELECT *,
           (SELECT first(provider_cost_rate ORDER BY min_monthly_volume, volume_tier_id)
            FROM payment_system_volume_tiers t
            WHERE t.payment_system_id = m.payment_system_id AND t.min_monthly_volume <= goal
              AND (t.max_monthly_volume IS NULL OR goal < t.max_monthly_volume)) AS new_rate,
           (SELECT first(provider_cost_rate ORDER BY min_monthly_volume, volume_tier_id)
            FROM payment_system_volume_tiers t
            WHERE t.payment_system_id = donor_id AND t.min_monthly_volume <= remaining
              AND (t.max_monthly_volume IS NULL OR remaining < t.max_monthly_volume)) AS donor_rate
    FROM moves m
    WHERE remaining >= 0
),
gains AS (
    SELECT *, goal::DECIMAL(28, 2) * (market - new_rate) + remaining * (donor_market - donor_rate) - worth - donor_worth AS exact_gain
    FROM priced
)
SELECT payment_system_id, pricing_month, donor_id AS donor_payment_system_id, shifted_volume,
       exact_gain::DECIMAL(28, 2) AS gain
FROM gains
WHERE exact_gain > 0
QUALIFY row_number() OVER (PARTITION BY payment_system_id, pricing_month ORDER BY exact_gain DESC, donor_id) = 1
