SELECT tariff_name, monthly_price, s.status AS subscription_status, count(*) AS accounts
FROM subscriptions s
JOIN tariffs USING (tariff_id)
WHERE NOT EXISTS (
    FROM subscriptions later
    WHERE later.account_id = s.account_id
      AND (later.valid_from, later.subscription_id) > (s.valid_from, s.subscription_id)
)
GROUP BY tariff_id, tariff_name, monthly_price, s.status
ORDER BY tariff_id, s.status
