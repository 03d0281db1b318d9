-- Every catalog movie's 11 nearest movies by cosine.
-- uses: movie_vectors
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id
                          ORDER BY round(similarity, 9) DESC, neighbor_id)::INT AS rank_no,
       neighbor_id, neighbor_title, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS neighbor_id, b.title AS neighbor_title,
           coalesce(list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0), 0)
               AS similarity
    FROM movie_vectors a, movie_vectors b
)
QUALIFY rank_no <= 11
