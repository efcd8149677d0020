SELECT (SELECT count(*) FROM subscriptions WHERE purchased_at > valid_from OR valid_from >= paid_till) AS invalid_subscription_dates
