WITH e AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
pairs AS MATERIALIZED (
    SELECT list_distance(a.vec, b.vec) AS dist FROM e a JOIN e b ON a.vec_id < b.vec_id
)
SELECT bin, n_pairs, sum(n_pairs) OVER (ORDER BY bin) / sum(n_pairs) OVER () AS cumulative_share
FROM (SELECT floor(dist * 50)::BIGINT AS bin, count(*) AS n_pairs FROM pairs GROUP BY bin)
