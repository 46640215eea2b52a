WITH p AS (SELECT user_id, date_trunc('month', purchase_date)::DATE AS m, min(date_trunc('month', purchase_date)::DATE) OVER (PARTITION BY user_id) AS cohort_month
           FROM purchases WHERE game_id IN (SELECT game_id FROM games)),
n AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_buyers FROM p GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_since, cohort_buyers,
  count(DISTINCT user_id) AS active_buyers, count(DISTINCT user_id) / cohort_buyers AS share
FROM p JOIN n USING (cohort_month) GROUP BY cohort_month, m, cohort_buyers
