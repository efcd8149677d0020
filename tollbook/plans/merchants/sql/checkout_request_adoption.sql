WITH pairs AS (
    SELECT r.*, p.amount, p.created_at AS paid_at,
           paid_at >= r.created_at AND paid_at < r.created_at + INTERVAL 90 DAY AS in_trial
    FROM checkout_requests r
    LEFT JOIN payments p
      ON p.account_id = r.account_id AND p.payment_system_id = r.requested_payment_system_id
     AND p.status = 'succeeded' AND NOT p.is_deleted
)
SELECT request_id, account_id, requested_payment_system_id, status,
       count(*) FILTER (paid_at < created_at) > 0 AS used_before,
       min(paid_at) FILTER (paid_at >= created_at) AS first_payment_at,
       count(*) FILTER (in_trial) AS payments_90d,
       coalesce(sum(amount) FILTER (in_trial), 0)::DECIMAL(28, 2) AS volume_90d
FROM pairs
GROUP BY ALL
