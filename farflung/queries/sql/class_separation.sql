WITH e AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vec, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
pairs AS MATERIALIZED (
    SELECT least(a.label, b.label)::BIGINT AS label_a,
           greatest(a.label, b.label)::BIGINT AS label_b,
           list_distance(a.vec, b.vec) AS dist
    FROM e a JOIN e b ON a.vec_id < b.vec_id
    WHERE a.label IS NOT NULL AND b.label IS NOT NULL
)
SELECT label_a, label_b, count(*) AS n_pairs,
       min(dist) AS min_distance, avg(dist) AS avg_distance, max(dist) AS max_distance
FROM pairs
GROUP BY label_a, label_b
