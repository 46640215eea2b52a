WITH bought AS (SELECT DISTINCT genre, user_id FROM purchases JOIN genres USING (game_id) WHERE game_id IN (SELECT game_id FROM games)),
n AS (SELECT genre, count(*) AS buyers FROM bought GROUP BY 1)
SELECT a.genre, b.genre AS other_genre, buyers, count(*) AS both_buyers, count(*) / buyers AS share
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.genre <> b.genre JOIN n ON n.genre = a.genre
GROUP BY 1, 2, 3
