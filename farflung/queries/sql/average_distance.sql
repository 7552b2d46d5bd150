WITH e AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
pairs AS MATERIALIZED (
    SELECT list_distance(a.vec, b.vec) AS dist FROM e a JOIN e b ON a.vec_id < b.vec_id
)
SELECT m AS n_points, total / (m * (m - 1) / 2) AS avg_distance,
       total / ((m * m - 1) / 2) AS avg_distance_compat
FROM (SELECT count(*) AS m FROM e), (SELECT sum(dist) AS total FROM pairs)
