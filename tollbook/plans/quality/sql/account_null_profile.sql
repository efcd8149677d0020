SELECT (SELECT count(*) FROM accounts WHERE email IS NULL) AS null_email,
       (SELECT count(*) FROM accounts WHERE region IS NULL) AS null_region,
       (SELECT count(*) FROM accounts WHERE business_segment IS NULL) AS null_segment,
       (SELECT count(*) FROM accounts WHERE company_size IS NULL) AS null_company_size
