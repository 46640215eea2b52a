SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month, count(*) AS copies,
       CAST(sum(CAST(g.price AS HUGEINT) * g.discount) AS DOUBLE) / 100 AS income,
       count(DISTINCT p.user_id) AS buyers
FROM purchases p JOIN games g ON g.game_id = p.game_id
GROUP BY 1
