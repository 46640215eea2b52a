SELECT 'games' AS table_name, 'developer_id' AS column_name, CAST(game_id AS VARCHAR) AS row_key, developer_id AS missing_id
FROM games WHERE developer_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'reviews', 'user_id', CAST(review_id AS VARCHAR), user_id FROM reviews WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'reviews', 'game_id', CAST(review_id AS VARCHAR), game_id FROM reviews WHERE game_id NOT IN (SELECT game_id FROM games)
UNION ALL SELECT 'genres', 'game_id', genre || '|' || CAST(game_id AS VARCHAR), game_id FROM genres WHERE game_id NOT IN (SELECT game_id FROM games)
UNION ALL SELECT 'purchases', 'game_id', CAST(game_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), game_id FROM purchases WHERE game_id NOT IN (SELECT game_id FROM games)
UNION ALL SELECT 'purchases', 'user_id', CAST(game_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), user_id FROM purchases WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'payment_information', 'user_id', CAST(card_id AS VARCHAR), user_id FROM payment_information WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'bank_account', 'user_id', account_id, user_id FROM bank_account WHERE user_id NOT IN (SELECT user_id FROM users)
