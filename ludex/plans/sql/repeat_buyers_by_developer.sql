WITH bought AS (
  SELECT g.developer_id, p.user_id, p.purchase_date,
         row_number() OVER (PARTITION BY g.developer_id, p.user_id ORDER BY p.purchase_date) AS k
  FROM purchases p JOIN games g ON g.game_id = p.game_id),
per_buyer AS (
  SELECT developer_id, user_id, count(*) AS n,
         max(purchase_date) FILTER (WHERE k = 2) - max(purchase_date) FILTER (WHERE k = 1) AS gap
  FROM bought GROUP BY developer_id, user_id)
SELECT developer_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       avg(CAST(gap AS DOUBLE)) AS avg_days_to_second
FROM per_buyer GROUP BY developer_id
