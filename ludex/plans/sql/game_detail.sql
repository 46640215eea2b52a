SELECT g.game_id, g.name, g.price, g.discount, g.publish_date,
       (SELECT count(*) FROM purchases p WHERE p.game_id = g.game_id) AS copies,
       (SELECT avg(CAST(r.rating AS DOUBLE)) FROM reviews r WHERE r.game_id = g.game_id) AS avg_rating,
       coalesce((SELECT list_sort(list(DISTINCT t.genre)) FROM genres t WHERE t.game_id = g.game_id), []::VARCHAR[]) AS genres,
       coalesce((SELECT list(struct_pack(comment := r.comment, rating := r.rating) ORDER BY r.comment, r.rating)
                 FROM reviews r WHERE r.game_id = g.game_id),
                []::STRUCT(comment VARCHAR, rating BIGINT)[]) AS reviews
FROM games g
