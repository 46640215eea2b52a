SELECT p.user_id, p.game_id, g.name, p.purchase_date, r.review_id,
       CASE WHEN r.comment <> '' THEN '"' || r.comment || '", (' || CAST(r.rating AS VARCHAR) || ') stars ' END AS review_text
FROM purchases p
JOIN games g ON g.game_id = p.game_id
LEFT JOIN reviews r ON r.user_id = p.user_id AND r.game_id = p.game_id
