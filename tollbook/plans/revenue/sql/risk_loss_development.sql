WITH valid AS (
    SELECT p.*, date_trunc('month', p.created_at)::DATE AS payment_month, r.risk_level
    FROM payments p
    LEFT JOIN account_risk_profiles r USING (account_id)
    WHERE status = 'succeeded' AND NOT is_deleted
),
cohorts AS (
    SELECT payment_month, risk_level, sum(amount)::DECIMAL(28, 2) AS gross_payment_volume,
           sum(amount::DECIMAL(28, 2) * risk_surcharge_rate)::DECIMAL(28, 2) AS risk_surcharge_revenue
    FROM valid
    GROUP BY ALL
),
ages AS (
    SELECT *, unnest(generate_series(0, datediff('month', payment_month,
                                                 (SELECT max(payment_month) FROM valid))))::INT AS months_since
    FROM cohorts
),
cases AS (
    SELECT payment_month, risk_level, dispute_fee,
           datediff('month', payment_month, opened_at) AS opened_after,
           datediff('month', payment_month, coalesce(resolved_at, opened_at)) AS closed_after,
           if(d.status = 'lost', greatest(disputed_amount - coalesce(recovered_amount, 0), 0), 0) AS loss
    FROM payment_disputes d
    JOIN valid USING (payment_id)
),
developed AS (
    SELECT a.payment_month, a.risk_level, months_since, gross_payment_volume, risk_surcharge_revenue,
           count(*) FILTER (opened_after <= months_since) AS cumulative_cases,
           coalesce(sum(dispute_fee) FILTER (opened_after <= months_since), 0)::DECIMAL(28, 2) AS cumulative_fees,
           coalesce(sum(loss) FILTER (closed_after <= months_since), 0)::DECIMAL(28, 2) AS cumulative_losses
    FROM ages a
    LEFT JOIN cases c ON c.payment_month = a.payment_month AND c.risk_level IS NOT DISTINCT FROM a.risk_level
    GROUP BY ALL
)
SELECT *,
       -- Whole numbers divide exactly, to one place more than is kept.
       (((cumulative_losses * 100)::HUGEINT * 1000000 // nullif((gross_payment_volume * 100)::HUGEINT, 0))
            ::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 3) AS loss_rate_pct,
       (risk_surcharge_revenue - cumulative_fees - cumulative_losses)::DECIMAL(28, 2) AS surcharge_left
FROM developed
