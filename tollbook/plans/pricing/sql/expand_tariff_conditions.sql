WITH places AS (SELECT tariff_id, row_number() OVER (ORDER BY tariff_id) AS i FROM tariffs)
SELECT row_number() OVER (ORDER BY payment_system_id, tariff_id) AS condition_id,
       tariff_id, payment_system_id,
       client_rates[i] AS client_fee_rate,
       (base_market_fee_rate - client_rates[i])::DECIMAL(7, 6) AS discount_from_market_rate
FROM rate_offers
JOIN payment_systems USING (payment_system_id)
JOIN places ON client_rates[i] IS NOT NULL
