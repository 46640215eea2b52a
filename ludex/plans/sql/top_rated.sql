WITH c AS (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id),
rated AS (SELECT c.*, avg(CAST(r.rating AS DOUBLE)) AS rating FROM c JOIN reviews r ON r.game_id = c.game_id
          GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY rating DESC, game_id) AS INTEGER) AS rank
FROM rated ORDER BY rating DESC, game_id LIMIT 100
