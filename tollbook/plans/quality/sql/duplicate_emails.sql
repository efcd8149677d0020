WITH holders AS (SELECT email, count(*) AS duplicate_count FROM accounts GROUP BY ALL)
SELECT * FROM holders WHERE duplicate_count >= 2
