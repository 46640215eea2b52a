WITH v AS (
  SELECT 'email' AS kind, email AS value, user_id AS id FROM users
  UNION ALL SELECT 'game_name', name, game_id FROM games),
f AS (SELECT kind, lower(regexp_replace(value,
        '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')) AS folded, id FROM v)
SELECT kind, folded, list_sort(list(id)) AS ids FROM f GROUP BY kind, folded HAVING count(*) >= 2
