SELECT 'users' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE user_id IS NULL OR name IS NULL OR email IS NULL OR is_gamer IS NULL OR is_developer IS NULL OR is_manager IS NULL) AS null_rows,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1) OR email IN (SELECT email FROM users GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows
FROM users
UNION ALL SELECT 'games', count(*),
  count(*) FILTER (WHERE game_id IS NULL OR name IS NULL OR discount IS NULL OR price IS NULL OR developer_id IS NULL OR publish_date IS NULL),
  count(*) FILTER (WHERE game_id IN (SELECT game_id FROM games GROUP BY 1 HAVING count(*) > 1) OR name IN (SELECT name FROM games GROUP BY 1 HAVING count(*) > 1))
FROM games
UNION ALL SELECT 'genres', count(*), count(*) FILTER (WHERE genre IS NULL OR game_id IS NULL),
  count(*) FILTER (WHERE (genre, game_id) IN (SELECT (genre, game_id) FROM genres GROUP BY genre, game_id HAVING count(*) > 1))
FROM genres
UNION ALL SELECT 'purchases', count(*), count(*) FILTER (WHERE purchase_date IS NULL OR game_id IS NULL OR user_id IS NULL),
  count(*) FILTER (WHERE (game_id, user_id) IN (SELECT (game_id, user_id) FROM purchases GROUP BY game_id, user_id HAVING count(*) > 1))
FROM purchases
UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE review_id IS NULL OR rating IS NULL OR comment IS NULL OR user_id IS NULL OR game_id IS NULL),
  count(*) FILTER (WHERE review_id IN (SELECT review_id FROM reviews GROUP BY 1 HAVING count(*) > 1))
FROM reviews
UNION ALL SELECT 'payment_information', count(*), count(*) FILTER (WHERE card_id IS NULL OR exp_date IS NULL OR name IS NULL OR user_id IS NULL),
  count(*) FILTER (WHERE card_id IN (SELECT card_id FROM payment_information GROUP BY 1 HAVING count(*) > 1))
FROM payment_information
UNION ALL SELECT 'bank_account', count(*),
  count(*) FILTER (WHERE account_id IS NULL OR routing_id IS NULL OR address IS NULL OR name IS NULL OR user_id IS NULL OR is_default IS NULL),
  count(*) FILTER (WHERE account_id IN (SELECT account_id FROM bank_account GROUP BY 1 HAVING count(*) > 1) OR routing_id IN (SELECT routing_id FROM bank_account GROUP BY 1 HAVING count(*) > 1))
FROM bank_account
UNION ALL SELECT 'cart_events', count(*), count(*) FILTER (WHERE event_id IS NULL OR ts IS NULL OR user_id IS NULL OR kind IS NULL),
  count(*) FILTER (WHERE event_id IN (SELECT event_id FROM cart_events GROUP BY 1 HAVING count(*) > 1))
FROM cart_events
UNION ALL SELECT 'form_posts', count(*), count(*) FILTER (WHERE seq IS NULL OR posted_at IS NULL OR route IS NULL OR form IS NULL),
  count(*) FILTER (WHERE seq IN (SELECT seq FROM form_posts GROUP BY 1 HAVING count(*) > 1))
FROM form_posts
