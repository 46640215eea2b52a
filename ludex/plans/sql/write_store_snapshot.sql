SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'payment_information', count(*) FROM payment_information
UNION ALL SELECT 'bank_account', count(*) FROM bank_account
