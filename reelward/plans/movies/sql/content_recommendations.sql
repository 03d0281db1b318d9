-- Every user's 11 nearest unseen movies.
-- uses: unseen_similarities
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(similarity, 9) DESC, movie_id)::INT AS rank_no,
       movie_id, title, similarity
FROM unseen_similarities
QUALIFY rank_no <= 11
