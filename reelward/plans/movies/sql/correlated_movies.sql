-- Every catalog movie's 10 best correlated movies.
-- uses: movie_vectors
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id
                          ORDER BY round(correlation, 9) DESC, neighbor_id)::INT AS rank_no,
       neighbor_id, neighbor_title, correlation
FROM (
    SELECT a.movie_id, b.movie_id AS neighbor_id, b.title AS neighbor_title,
           list_dot_product(a.centered, b.centered) / (a.centered_norm * b.centered_norm)
               AS correlation
    FROM movie_vectors a, movie_vectors b
)
WHERE correlation IS NOT NULL
QUALIFY rank_no <= 10
