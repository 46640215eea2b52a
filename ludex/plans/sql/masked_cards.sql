SELECT user_id, lpad(CAST(card_id % 10000 AS VARCHAR), 4, '0') AS last4, exp_date FROM payment_information
