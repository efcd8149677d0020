WITH counts(table_name, required, length, value) AS (
    SELECT 'accounts',
           count(*) - (SELECT count(*) FROM accounts WHERE COLUMNS(* EXCLUDE (closed_at, risk_adjustment)) IS NOT NULL),
           count(*) FILTER (length(email) > 255 OR length(region) > 100 OR length(business_segment) > 50
                            OR length(company_size) > 20 OR length(account_status) > 20),
           count(*) FILTER (company_size NOT IN ('small', 'medium', 'large') OR closed_at <= created_at
                            OR NOT (account_status = 'active' AND closed_at IS NULL
                                    OR account_status = 'churned' AND closed_at IS NOT NULL))
    FROM accounts
    UNION ALL
    SELECT 'payment_systems',
           count(*) - (SELECT count(*) FROM payment_systems WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (length(payment_system_name) > 100 OR length(provider_type) > 50),
           count(*) FILTER (floor(base_market_fee_rate) <> 0)
    FROM payment_systems
    UNION ALL
    SELECT 'payment_system_volume_tiers',
           count(*) - (SELECT count(*) FROM payment_system_volume_tiers WHERE COLUMNS(* EXCLUDE (max_monthly_volume)) IS NOT NULL),
           count(*) FILTER (length(tier_name) > 50),
           count(*) FILTER (min_monthly_volume < 0 OR max_monthly_volume <= min_monthly_volume
                            OR floor(provider_cost_rate) <> 0)
    FROM payment_system_volume_tiers
    UNION ALL
    SELECT 'tariffs',
           count(*) - (SELECT count(*) FROM tariffs WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (length(tariff_name) > 50),
           count(*) FILTER (monthly_price < 0)
    FROM tariffs
    UNION ALL
    SELECT 'tariff_payment_conditions',
           count(*) - (SELECT count(*) FROM tariff_payment_conditions WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (false),
           count(*) FILTER (floor(client_fee_rate) <> 0 OR floor(discount_from_market_rate) <> 0)
    FROM tariff_payment_conditions
    UNION ALL
    SELECT 'subscriptions',
           count(*) - (SELECT count(*) FROM subscriptions WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (length(status) > 30),
           count(*) FILTER (status NOT IN ('active', 'expired', 'cancelled')
                            OR purchased_at > valid_from OR valid_from >= paid_till)
    FROM subscriptions
    UNION ALL
    SELECT 'account_risk_profiles',
           count(*) - (SELECT count(*) FROM account_risk_profiles WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (length(risk_level) > 20),
           count(*) FILTER (risk_level NOT IN ('low', 'medium', 'high') OR risk_score NOT BETWEEN 0 AND 1
                            OR floor(chargeback_rate) <> 0 OR floor(refund_rate) <> 0
                            OR floor(risk_surcharge_rate) <> 0)
    FROM account_risk_profiles
    UNION ALL
    SELECT 'checkout_requests',
           count(*) - (SELECT count(*) FROM checkout_requests WHERE COLUMNS(*) IS NOT NULL),
           count(*) FILTER (length(status) > 30 OR length(request_reason) > 100),
           count(*) FILTER (status NOT IN ('new', 'in_progress', 'approved', 'rejected'))
    FROM checkout_requests
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations
