-- The movies that correlate best with the most rated title.
-- uses: correlated_movies, most_rated_title
SELECT rank_no, c.movie_id AS query_movie_id, neighbor_id AS movie_id, neighbor_title AS title,
       correlation
FROM correlated_movies c JOIN most_rated_title t ON c.movie_id = t.movie_id
