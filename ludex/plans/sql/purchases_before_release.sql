SELECT p.game_id, p.user_id, p.purchase_date, g.publish_date, CAST(g.publish_date - p.purchase_date AS INTEGER) AS days_early
FROM purchases p JOIN games g ON g.game_id = p.game_id WHERE p.purchase_date < g.publish_date
