-- The biases of all users and movies over the whole training set.
-- uses: split_biases
SELECT side, id AS entity_id, n_ratings, bias FROM split_biases WHERE n_folds = 1
