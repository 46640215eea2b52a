WITH e AS (SELECT DISTINCT event_id, ts, user_id, kind, game_id FROM cart_events),
c AS (SELECT event_id, ts, user_id, kind, CASE WHEN kind = 'add' THEN game_id END AS game_id FROM e
      WHERE kind IN ('add', 'checkout', 'logout') AND NOT (kind = 'add' AND game_id IS NULL)),
n AS (SELECT *, coalesce(sum(CASE WHEN kind <> 'add' THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cart_no FROM c),
items AS (SELECT DISTINCT user_id, cart_no, game_id FROM n WHERE kind = 'add'),
closings AS (SELECT user_id, cart_no, event_id, kind, ts FROM n WHERE kind <> 'add'),
open_items AS (SELECT i.user_id, i.game_id FROM items i
               WHERE NOT EXISTS (SELECT 1 FROM closings x WHERE x.user_id = i.user_id AND x.cart_no = i.cart_no)),
lines AS (SELECT o.user_id, o.game_id, g.name, g.discount - 100 AS price_change_pct,
                 CAST(trunc(CAST(g.discount * g.price AS DOUBLE) / 100) AS BIGINT) AS line_price
          FROM open_items o JOIN games g ON g.game_id = o.game_id),
checkout_items AS (SELECT x.event_id, x.user_id, i.game_id, x.ts, CAST(timezone('UTC', x.ts) AS DATE) AS purchase_date
                   FROM closings x JOIN items i ON i.user_id = x.user_id AND i.cart_no = x.cart_no WHERE x.kind = 'checkout'),
judged AS (SELECT ci.*, CASE
             WHEN ci.game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
             WHEN EXISTS (SELECT 1 FROM purchases p WHERE p.game_id = ci.game_id AND p.user_id = ci.user_id) THEN 'owned'
             WHEN EXISTS (SELECT 1 FROM checkout_items b WHERE b.user_id = ci.user_id AND b.game_id = ci.game_id
                          AND (b.ts < ci.ts OR (b.ts = ci.ts AND b.event_id < ci.event_id))) THEN 'bought_earlier'
           END AS reason FROM checkout_items ci)
SELECT x.event_id, x.user_id, count(*) AS items FROM closings x JOIN items i ON i.user_id = x.user_id AND i.cart_no = x.cart_no WHERE x.kind = 'logout' GROUP BY x.event_id, x.user_id
