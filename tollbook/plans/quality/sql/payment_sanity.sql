SELECT (SELECT count(*) FROM payments WHERE amount < 0) AS negative_amounts,
       (SELECT count(*) FROM payments WHERE client_fee_amount < 0) AS negative_commissions,
       (SELECT count(*) FROM payments WHERE client_fee_amount > amount) AS commission_above_amount,
       (SELECT count(*) FROM payments WHERE account_id IS NULL) AS null_account_id
