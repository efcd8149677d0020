SELECT (SELECT count(*) FROM subscriptions ANTI JOIN accounts USING (account_id)) AS subscriptions_without_account
