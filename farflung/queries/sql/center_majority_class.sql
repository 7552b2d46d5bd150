WITH p AS MATERIALIZED (
    SELECT point_id, vec, label FROM points
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
c AS MATERIALIZED (
    SELECT center_id, vec, center_set FROM centers
    WHERE len(vec) = 8 AND len(list_filter(vec, lambda x: isfinite(x))) = 8
),
served AS MATERIALIZED (
    SELECT center_id, label, list_distance(p.vec, c.vec) AS dist
    FROM p, c
    QUALIFY row_number() OVER (PARTITION BY center_set, point_id ORDER BY dist, center_id) = 1
),
counts AS MATERIALIZED (
    SELECT center_id, label, count(*) AS n, count(label) AS labelled FROM served GROUP BY ALL
)
SELECT center_id, coalesce(sum(n), 0)::BIGINT AS n_points,
       coalesce(sum(labelled), 0)::BIGINT AS n_labelled,
       first(label ORDER BY labelled DESC, label) AS top_label,
       max(labelled) / nullif(sum(labelled), 0) AS purity
FROM c LEFT JOIN counts USING (center_id)
GROUP BY center_id
