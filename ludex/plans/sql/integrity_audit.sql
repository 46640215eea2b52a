SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'repeated_key' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM users
  WHERE user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1) OR email IN (SELECT email FROM users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'games', 'repeated_key', CAST(game_id AS VARCHAR) FROM games
  WHERE game_id IN (SELECT game_id FROM games GROUP BY 1 HAVING count(*) > 1) OR name IN (SELECT name FROM games GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'genres', 'repeated_key', genre || '|' || CAST(game_id AS VARCHAR) FROM genres GROUP BY genre, game_id HAVING count(*) > 1
  UNION ALL SELECT 'purchases', 'repeated_key', CAST(game_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) FROM purchases GROUP BY game_id, user_id HAVING count(*) > 1
  UNION ALL SELECT 'reviews', 'repeated_key', CAST(review_id AS VARCHAR) FROM reviews GROUP BY review_id HAVING count(*) > 1
  UNION ALL SELECT 'payment_information', 'repeated_key', CAST(card_id AS VARCHAR) FROM payment_information GROUP BY card_id HAVING count(*) > 1
  UNION ALL SELECT 'bank_account', 'repeated_key', account_id || '|' || routing_id FROM bank_account
  WHERE account_id IN (SELECT account_id FROM bank_account GROUP BY 1 HAVING count(*) > 1) OR routing_id IN (SELECT routing_id FROM bank_account GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'games', 'orphan_developer_id', CAST(game_id AS VARCHAR) FROM games WHERE developer_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'reviews', 'orphan_user_id', CAST(review_id AS VARCHAR) FROM reviews WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'reviews', 'orphan_game_id', CAST(review_id AS VARCHAR) FROM reviews WHERE game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'genres', 'orphan_game_id', genre || '|' || CAST(game_id AS VARCHAR) FROM genres WHERE game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'purchases', 'orphan_game_id', CAST(game_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) FROM purchases WHERE game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'purchases', 'orphan_user_id', CAST(game_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) FROM purchases WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'payment_information', 'orphan_user_id', CAST(card_id AS VARCHAR) FROM payment_information WHERE user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'bank_account', 'orphan_user_id', account_id || '|' || routing_id FROM bank_account WHERE user_id NOT IN (SELECT user_id FROM users)
)
