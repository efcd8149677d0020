SELECT (SELECT count(*) FROM subscriptions ANTI JOIN tariffs USING (tariff_id)) AS subscriptions_without_tariff
