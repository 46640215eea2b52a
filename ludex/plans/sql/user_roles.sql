SELECT user_id, CASE WHEN is_gamer THEN 'gamer' WHEN is_developer THEN 'developer' ELSE 'manager' END AS role FROM users
