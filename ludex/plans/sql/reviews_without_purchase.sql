SELECT r.review_id, r.user_id, r.game_id, r.rating FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.game_id = r.game_id AND p.user_id = r.user_id)
