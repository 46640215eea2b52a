WITH sold AS (
  SELECT t.genre, count(*) AS copies, CAST(sum(CAST(g.price AS HUGEINT) * g.discount) AS DOUBLE) / 100 AS income
  FROM purchases p JOIN games g ON g.game_id = p.game_id JOIN genres t ON t.game_id = g.game_id
  WHERE p.purchase_date > DATE '2019-12-31' AND p.purchase_date < DATE '2021-01-01'
  GROUP BY t.genre)
SELECT genre, copies, income, CAST(row_number() OVER (ORDER BY copies DESC, genre) AS INTEGER) AS rank FROM sold
