WITH a AS MATERIALIZED (
    SELECT probe_id, vec FROM probes
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
b AS MATERIALIZED (
    SELECT point_id, vec FROM points
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
)
SELECT probe_id, point_id,
       list_sum(list_transform(list_zip(a.vec, b.vec), lambda z: (z[1] - z[2]) * (z[1] - z[2])))
           AS sq_dist,
       list_distance(a.vec, b.vec) AS dist
FROM a, b
