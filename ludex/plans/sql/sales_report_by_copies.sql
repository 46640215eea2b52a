WITH sold AS (
  SELECT g.game_id, g.name, count(*) AS copies, sum(CAST(g.price AS HUGEINT) * g.discount) AS cents
  FROM purchases p JOIN games g ON g.game_id = p.game_id
  WHERE p.purchase_date > DATE '2019-12-31' AND p.purchase_date < DATE '2021-01-01'
  GROUP BY g.game_id, g.name)
SELECT game_id, name, copies, income,
       CAST(row_number() OVER (ORDER BY copies DESC, game_id) AS INTEGER) AS rank
FROM (SELECT *, CAST(cents AS DOUBLE) / 100 AS income FROM sold)
