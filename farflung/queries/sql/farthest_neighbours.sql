WITH p AS MATERIALIZED (
    SELECT point_id, vec FROM plane_points
    WHERE len(vec) = 2 AND len(list_filter(vec, lambda x: isfinite(x))) = 2
),
pairs AS NOT MATERIALIZED (
    SELECT a.point_id, b.point_id AS other_id, list_distance(a.vec, b.vec) AS dist
    FROM p a JOIN p b ON a.point_id <> b.point_id
),
best AS MATERIALIZED (
    SELECT point_id, max(dist) AS dist FROM pairs GROUP BY point_id
)
SELECT point_id, min(other_id) AS farthest_id, min(dist) AS dist
FROM p LEFT JOIN (pairs JOIN best USING (point_id, dist)) USING (point_id)
GROUP BY point_id
