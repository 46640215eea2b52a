SELECT user_id, game_id, count(*) AS reviews, count(DISTINCT (comment, rating)) AS distinct_texts
FROM reviews GROUP BY user_id, game_id HAVING count(*) >= 2
