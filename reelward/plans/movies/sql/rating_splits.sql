-- The training set once per way of splitting it: whole, by each of 5 folds and by each of 2. Each
-- split is given user-based and item-based, the side to be compared being the entity.
-- uses: training_ratings
SELECT n_folds, fold, user_based,
       fold = CASE n_folds WHEN 5 THEN fold5 WHEN 2 THEN fold2 ELSE -1 END AS is_test,
       if(user_based, user_id, movie_id) AS entity, if(user_based, movie_id, user_id) AS context,
       rating, n_folds * 100 + fold * 10 + user_based::INT AS split
FROM training_ratings,
     (SELECT n_folds, unnest(range(n_folds)) AS fold FROM (VALUES (1), (5), (2)) t(n_folds)),
     (VALUES (true), (false)) s(user_based)
