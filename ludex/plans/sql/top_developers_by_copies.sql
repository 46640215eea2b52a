WITH sold AS (
  SELECT g.developer_id, count(*) AS copies, CAST(sum(CAST(g.price AS HUGEINT) * g.discount) AS DOUBLE) / 100 AS income
  FROM purchases p JOIN games g ON g.game_id = p.game_id
  WHERE p.purchase_date > DATE '2019-12-31' AND p.purchase_date < DATE '2021-01-01'
  GROUP BY g.developer_id)
SELECT developer_id, copies, income, CAST(row_number() OVER (ORDER BY copies DESC, developer_id) AS INTEGER) AS rank FROM sold
