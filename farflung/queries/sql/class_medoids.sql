WITH e AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vec, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
totals AS MATERIALIZED (
    SELECT a.label::BIGINT AS label, count(*) AS n_points, a.vec_id,
           sum(list_distance(a.vec, b.vec)) AS total_distance,
           max(list_distance(a.vec, b.vec)) AS radius
    FROM e a JOIN e b ON a.label IS NOT DISTINCT FROM b.label
    GROUP BY a.label, a.vec_id
),
tied AS MATERIALIZED (
    SELECT * FROM totals
    QUALIFY total_distance <= min(total_distance) OVER (PARTITION BY label) * (1 + 1e-9)
)
SELECT * FROM tied QUALIFY vec_id = min(vec_id) OVER (PARTITION BY label)
