WITH RECURSIVE p AS MATERIALIZED (
    SELECT point_id, vec, (point_id % 64 + 64) % 64 AS bucket FROM points
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
walk(bucket, ids) AS (
    SELECT bucket, [min(point_id)] FROM p GROUP BY bucket
    UNION ALL
    SELECT bucket, list_append(ids, first(point_id ORDER BY gap DESC, point_id))
    FROM (
        SELECT walk.bucket, ids, free.point_id, min(list_distance(free.vec, picked.vec)) AS gap
        FROM walk
        JOIN p picked ON picked.bucket = walk.bucket AND list_contains(ids, picked.point_id)
        JOIN p free ON free.bucket = walk.bucket AND NOT list_contains(ids, free.point_id)
        WHERE len(ids) < 20
        GROUP BY ALL
    )
    GROUP BY bucket, ids
)
SELECT bucket, len(ids) - 1 AS pick, ids[-1] AS point_id FROM walk
