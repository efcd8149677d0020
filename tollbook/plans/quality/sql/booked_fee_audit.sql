WITH valid AS (SELECT * FROM payments WHERE status = 'succeeded' AND NOT is_deleted),
covered AS (
    SELECT p.*, s.tariff_id AS due_tariff_id
    FROM valid p
    LEFT JOIN subscriptions s
      ON s.account_id = p.account_id AND s.valid_from <= p.created_at AND p.created_at < s.paid_till
    QUALIFY row_number() OVER (PARTITION BY p.payment_id
                               ORDER BY s.valid_from DESC, s.subscription_id DESC) = 1
),
audited AS (
    SELECT p.payment_id, p.account_id, p.tariff_id AS booked_tariff_id, due_tariff_id,
           p.client_fee_amount AS booked_fee,
           (p.amount::DECIMAL(28, 2) * (c.client_fee_rate + r.risk_surcharge_rate))::DECIMAL(18, 2) AS due_fee,
           (booked_fee - due_fee)::DECIMAL(18, 2) AS overcharge,
           CASE WHEN due_fee IS NULL THEN 'unpriceable'
                WHEN booked_tariff_id <> due_tariff_id THEN 'wrong_tariff'
                WHEN abs(overcharge) > 0.01 THEN 'wrong_fee' END AS finding
    FROM covered p
    LEFT JOIN tariff_payment_conditions c
      ON c.tariff_id = due_tariff_id AND c.payment_system_id = p.payment_system_id
    LEFT JOIN account_risk_profiles r ON r.account_id = p.account_id
)
SELECT * FROM audited WHERE finding IS NOT NULL
