-- All rating rows with NaN as null, and their UTC time if it lies in the years 1 to 9999.
SELECT user_id, movie_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, rated_at,
       CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(rated_at * 1000000) END AS view_time
FROM ratings
