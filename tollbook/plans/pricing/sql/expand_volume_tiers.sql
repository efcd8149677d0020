WITH places AS (SELECT *, generate_subscripts(tier_floors, 1) AS i FROM rate_offers)
SELECT row_number() OVER (ORDER BY payment_system_id, i) AS volume_tier_id,
       payment_system_id,
       'Tier ' || i AS tier_name,
       tier_floors[i] AS min_monthly_volume,
       tier_floors[i + 1] AS max_monthly_volume,
       cost_rates[i] AS provider_cost_rate
FROM places
WHERE tier_floors[i] IS NOT NULL AND cost_rates[i] IS NOT NULL
