WITH p AS MATERIALIZED (
    SELECT point_id, vec FROM wide_points
    WHERE len(vec) = 50 AND len(list_filter(vec, lambda x: isfinite(x))) = 50
),
best AS MATERIALIZED (
    SELECT a.point_id AS id_a, b.point_id AS id_b, list_distance(a.vec, b.vec) AS dist
    FROM p a JOIN p b ON a.point_id < b.point_id
    ORDER BY dist DESC, id_a, id_b
    LIMIT 1
)
SELECT n_points, id_a, id_b, coalesce(dist, 0) AS diameter
FROM (SELECT count(*) AS n_points FROM p) LEFT JOIN best ON true
