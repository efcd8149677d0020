WITH primaries AS (
    SELECT account_id, payment_system_id AS primary_payment_system_id, sum(amount)::DECIMAL(28, 2) AS primary_volume
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY account_id, payment_system_id
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY -sum(amount), payment_system_id) = 1
),
bookings AS (
    SELECT account_id, last(tariff_id ORDER BY created_at, payment_id) AS tariff_id
    FROM payments
    WHERE status = 'succeeded' AND NOT is_deleted
    GROUP BY ALL
),
records AS (
    SELECT payment_system_id, count(*) FILTER (status = 'succeeded' AND NOT is_deleted) / count(*) AS success
    FROM payments
    GROUP BY ALL
),
offers AS (
    FROM tariff_payment_conditions JOIN payment_systems USING (payment_system_id) JOIN records USING (payment_system_id)
)
SELECT account_id, b.tariff_id, primary_payment_system_id, primary_volume,
       other.payment_system_id AS recommended_payment_system_id,
       (primary_volume * (own.client_fee_rate - other.client_fee_rate))::DECIMAL(28, 2) AS fee_saving
FROM primaries
JOIN bookings b USING (account_id)
JOIN offers own ON own.tariff_id = b.tariff_id AND own.payment_system_id = primary_payment_system_id
JOIN offers other
  ON other.tariff_id = b.tariff_id AND other.is_active AND other.provider_type = own.provider_type
 AND other.client_fee_rate < own.client_fee_rate AND other.success >= own.success
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY other.client_fee_rate, other.payment_system_id) = 1
