-- The distinct pairs of a known user and a movie.
SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL
