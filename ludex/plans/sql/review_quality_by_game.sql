SELECT game_id, count(*) AS reviews,
       count(*) FILTER (WHERE regexp_replace(comment,
         '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') = '') AS blank_comments,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS off_scale,
       count(*) - count(DISTINCT user_id) AS repeats,
       avg(CAST(rating AS DOUBLE)) AS avg_rating,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_valid
FROM reviews GROUP BY game_id
