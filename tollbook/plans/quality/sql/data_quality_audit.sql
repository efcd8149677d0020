SELECT *
FROM (VALUES
    ('null_email', (SELECT count(*) FROM accounts WHERE email IS NULL)),
    ('null_region', (SELECT count(*) FROM accounts WHERE region IS NULL)),
    ('null_segment', (SELECT count(*) FROM accounts WHERE business_segment IS NULL)),
    ('null_company_size', (SELECT count(*) FROM accounts WHERE company_size IS NULL)),
    ('negative_amounts', (SELECT count(*) FROM payments WHERE amount < 0)),
    ('negative_commissions', (SELECT count(*) FROM payments WHERE client_fee_amount < 0)),
    ('commission_above_amount', (SELECT count(*) FROM payments WHERE client_fee_amount > amount)),
    ('null_account_id', (SELECT count(*) FROM payments WHERE account_id IS NULL)),
    ('payments_without_account', (SELECT count(*) FROM payments ANTI JOIN accounts USING (account_id))),
    ('subscriptions_without_account', (SELECT count(*) FROM subscriptions ANTI JOIN accounts USING (account_id))),
    ('subscriptions_without_tariff', (SELECT count(*) FROM subscriptions ANTI JOIN tariffs USING (tariff_id))),
    ('invalid_subscription_dates', (SELECT count(*) FROM subscriptions WHERE purchased_at > valid_from OR valid_from >= paid_till))
) checks(check_name, violations)
