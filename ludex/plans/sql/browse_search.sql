WITH c AS (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id),
hit AS (SELECT * FROM c WHERE translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%r_n%'),
dec AS (SELECT hit.*,
          coalesce((SELECT list_sort(list(DISTINCT t.genre)) FROM genres t WHERE t.game_id = hit.game_id), []::VARCHAR[]) AS genres,
          hit.discount - 100 AS price_change_pct, CAST(year(hit.publish_date) AS INTEGER) AS year,
          NOT EXISTS (SELECT 1 FROM purchases p WHERE p.game_id = hit.game_id AND p.user_id = 3) AS can_add
        FROM hit)
SELECT * FROM dec WHERE year > 2000 AND year <= 2020 AND price > 0 AND price <= 50
