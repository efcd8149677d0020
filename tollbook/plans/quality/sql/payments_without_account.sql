SELECT (SELECT count(*) FROM payments ANTI JOIN accounts USING (account_id)) AS payments_without_account
