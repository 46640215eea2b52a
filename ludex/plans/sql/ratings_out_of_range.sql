SELECT game_id, count(*) FILTER (WHERE rating < 1 OR rating > 5) AS bad_reviews,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_valid
FROM reviews GROUP BY game_id HAVING count(*) FILTER (WHERE rating < 1 OR rating > 5) > 0
