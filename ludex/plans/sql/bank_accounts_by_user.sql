SELECT user_id, account_id, routing_id, is_default FROM bank_account
