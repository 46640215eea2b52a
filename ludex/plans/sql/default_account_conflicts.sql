SELECT user_id, count(*) AS accounts, count(*) FILTER (WHERE is_default) AS defaults
FROM bank_account GROUP BY user_id HAVING count(*) FILTER (WHERE is_default) <> 1
