-- The listed popular movies.
-- uses: popular_movies
SELECT movie_id, title, genres, n_ratings
FROM movies JOIN popular_movies USING (movie_id)
