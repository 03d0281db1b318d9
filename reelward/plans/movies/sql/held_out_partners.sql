-- For each held-out rating, every training rating in its context by an entity that shares another.
-- uses: rating_norms, shared_ratings
SELECT p.*, t.context, r.rating, r.entity_mean, r.entity_sd, r.baseline
FROM rating_norms t
JOIN rating_norms r ON r.split = t.split AND r.context = t.context
JOIN shared_ratings p ON p.split = t.split AND p.entity = t.entity AND p.other = r.entity
WHERE t.is_test AND NOT r.is_test
