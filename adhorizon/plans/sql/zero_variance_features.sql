-- The spread of every predictor.
WITH predictors AS (
    SELECT COLUMNS(* EXCLUDE (date, revenue))::DOUBLE FROM feature_matrix
)
SELECT
    feature, min(value) AS min_value, max(value) AS max_value, stddev_pop(value) AS std,
    min(value) = max(value) AS is_constant
FROM (UNPIVOT predictors ON COLUMNS(*) INTO NAME feature VALUE value)
GROUP BY feature
