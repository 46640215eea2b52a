SELECT ts::DATE AS day, game_id, count(DISTINCT user_id) AS users, row_number() OVER (PARTITION BY ts::DATE ORDER BY count(DISTINCT user_id) DESC, game_id)::INT AS rank
FROM cart_events WHERE kind = 'add' AND game_id IN (SELECT game_id FROM games) GROUP BY 1, 2 QUALIFY rank <= 100
