WITH sold AS (
  SELECT g.developer_id, count(*) AS copies, CAST(sum(CAST(g.price AS HUGEINT) * g.discount) AS DOUBLE) / 100 AS income
  FROM purchases p JOIN games g ON g.game_id = p.game_id GROUP BY g.developer_id),
d AS (SELECT user_id, count(*) AS n, min(account_id) AS account FROM bank_account WHERE is_default GROUP BY user_id)
SELECT s.developer_id, s.copies, s.income, coalesce(d.n, 0) AS default_accounts,
       CASE WHEN d.n = 1 THEN d.account END AS payout_account
FROM sold s LEFT JOIN d ON d.user_id = s.developer_id
