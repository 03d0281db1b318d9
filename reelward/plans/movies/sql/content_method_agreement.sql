-- How far each movie's first 10 by correlation and by cosine agree.
-- uses: correlated_movies, movie_neighbors
SELECT movie_id, len(pearson)::INT AS n_pearson, len(cosine)::INT AS n_cosine,
       len(list_intersect(pearson, cosine))::INT AS n_common, pearson = cosine AS same_order
FROM (
    SELECT movie_id, cosine, coalesce(ids, []) AS pearson
    FROM (SELECT movie_id, list(neighbor_id ORDER BY rank_no) AS cosine
          FROM movie_neighbors WHERE rank_no <= 10 GROUP BY movie_id)
    LEFT JOIN (SELECT movie_id, list(neighbor_id ORDER BY rank_no) AS ids
               FROM correlated_movies GROUP BY movie_id) USING (movie_id)
)
