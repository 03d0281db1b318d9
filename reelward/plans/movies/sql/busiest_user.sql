-- The user with the most rating rows.
SELECT user_id FROM ratings WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
