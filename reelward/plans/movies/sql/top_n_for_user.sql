-- The busiest user's 15 unrated movies with the highest estimate.
-- uses: busiest_user, recommend_top_n
SELECT * FROM recommend_top_n SEMI JOIN busiest_user USING (user_id)
