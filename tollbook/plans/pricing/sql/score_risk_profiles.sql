-- The scorecard's weights by segment and by size.
WITH segments(business_segment, segment_weight) AS (VALUES
    ('saas', 0.05), ('education', 0.08), ('services', 0.10), ('retail', 0.12),
    ('other', 0.14), ('ecommerce', 0.16), ('entertainment', 0.19), ('travel', 0.27)
),
sizes(company_size, size_weight) AS (VALUES ('small', 0.05), ('medium', 0.00), ('large', -0.03)),
scores AS (
    SELECT *, greatest(0.01, least(0.55, segment_weight + size_weight + coalesce(risk_adjustment, 0))) AS score
    FROM accounts
    JOIN segments USING (business_segment)
    JOIN sizes USING (company_size)
)
SELECT row_number() OVER (ORDER BY account_id) AS risk_profile_id,
       account_id,
       if(score < 0.13, 'low', if(score < 0.25, 'medium', 'high')) AS risk_level,
       score::DECIMAL(7, 4) AS risk_score,
       greatest(0.0001, least(0.04, score * 0.055))::DECIMAL(7, 6) AS chargeback_rate,
       greatest(0.001, least(0.12, score * 0.16))::DECIMAL(7, 6) AS refund_rate,
       if(score < 0.13, 0, if(score < 0.25, 0.0015, 0.004))::DECIMAL(7, 6) AS risk_surcharge_rate,
       created_at AS assessed_at
FROM scores
