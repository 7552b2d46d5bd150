WITH p AS MATERIALIZED (
    SELECT point_id, vec, label FROM points
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
c AS MATERIALIZED (
    SELECT center_id, vec, center_set FROM centers
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
served AS MATERIALIZED (
    SELECT point_id, label, center_id, list_distance(p.vec, c.vec) AS dist
    FROM p, c
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, center_id) = 1
)
SELECT row_number() OVER (ORDER BY dist DESC, point_id) - 1 AS pos, * FROM served QUALIFY pos < 100
