WITH c AS (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id),
tagged AS (SELECT c.*, coalesce((SELECT list_sort(list(DISTINCT t.genre)) FROM genres t WHERE t.game_id = c.game_id), []::VARCHAR[]) AS genres FROM c)
SELECT * FROM tagged WHERE list_contains(genres, 'action') AND list_contains(genres, 'fps')
