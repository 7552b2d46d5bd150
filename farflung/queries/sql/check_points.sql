WITH checked AS MATERIALIZED (
    SELECT vec, len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8 AS valid
    FROM points
)
SELECT count(*) AS n_rows,
       count(*) FILTER (vec IS NULL) AS n_missing,
       count(*) FILTER (len(vec) <> 8) AS n_wrong_dim,
       count(*) FILTER (len(vec) = 8 AND NOT valid) AS n_not_finite,
       count(*) FILTER (valid) AS n_points,
       count(DISTINCT list_transform(vec, lambda x: x + 0.0)) FILTER (valid) AS n_distinct,
       min(len(vec)) AS min_dim,
       max(len(vec)) AS max_dim,
       n_points // 16 AS max_k,
       max_k >= 10 AS size_ok
FROM checked
