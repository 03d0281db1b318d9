-- Every user's 15 best unrated movies under the setting that wins the search.
-- uses: tune_recommender, rating_splits, shared_ratings
WITH winner AS (
    SELECT measure, min_support, user_based FROM tune_recommender WHERE rank_no = 1
), given AS (
    SELECT entity, context, rating, avg(rating) OVER (PARTITION BY entity) AS mean
    FROM rating_splits JOIN winner USING (user_based) WHERE n_folds = 1
), neighbors AS (
    SELECT p.entity, r.context, if(measure = 'msd', msd, cosine) AS sim, rating - mean AS deviation
    FROM shared_ratings p JOIN winner USING (user_based) JOIN given r ON r.entity = p.other
    WHERE n_folds = 1 AND n_shared >= min_support
    QUALIFY row_number() OVER (PARTITION BY p.entity, r.context
                               ORDER BY round(sim, 9) DESC, p.other) <= 40
), estimates AS (
    SELECT if(user_based, entity, context) AS user_id, if(user_based, context, entity) AS movie_id,
           least(greatest(mean + coalesce(pull, 0), 0.5), 5) AS estimate,
           measure, min_support, user_based
    FROM (SELECT * FROM winner, (SELECT DISTINCT entity, mean FROM given),
                        (SELECT DISTINCT context FROM given))
    ANTI JOIN given USING (entity, context)
    LEFT JOIN (SELECT entity, context, sum(sim * deviation) / sum(sim) AS pull
               FROM neighbors GROUP BY ALL) USING (entity, context)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(estimate, 9) DESC, movie_id)::INT AS rank_no,
       movie_id, estimate, title, measure, min_support, user_based
FROM estimates LEFT JOIN movies USING (movie_id)
QUALIFY rank_no <= 15
