-- The movies nearest by cosine to the most rated title.
-- uses: movie_neighbors, most_rated_title
SELECT rank_no, n.movie_id AS query_movie_id, neighbor_id AS movie_id, neighbor_title AS title,
       similarity
FROM movie_neighbors n JOIN most_rated_title t ON n.movie_id = t.movie_id
