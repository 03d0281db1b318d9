-- The mean of each vector position over a user's seen catalog movies.
-- uses: viewings, vector_cells
SELECT user_id, feature, avg(x) AS weight, count(*) AS n_seen
FROM viewings JOIN vector_cells USING (movie_id)
GROUP BY user_id, feature
