WITH owned AS (SELECT DISTINCT user_id, game_id FROM purchases
               WHERE game_id IN (SELECT game_id FROM games JOIN users ON developer_id = users.user_id)),
n AS (SELECT game_id, count(*) AS n FROM owned GROUP BY 1),
pairs AS (SELECT a.game_id AS a, b.game_id AS b, count(*) AS shared FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY 1, 2),
close AS (SELECT a, b, 1000000 * shared // (x.n + y.n - shared) AS c FROM pairs JOIN n x ON a = x.game_id JOIN n y ON b = y.game_id),
near AS (SELECT * FROM close QUALIFY row_number() OVER (PARTITION BY a ORDER BY c DESC, b) <= 20),
scored AS (SELECT user_id, b AS game_id, sum(c)::BIGINT AS score FROM owned JOIN near ON a = game_id GROUP BY 1, 2)
SELECT user_id, game_id, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, game_id)::INT AS rank
FROM scored ANTI JOIN owned USING (user_id, game_id) QUALIFY rank <= 10
