WITH tried AS MATERIALIZED (
    SELECT DISTINCT n_buckets::BIGINT AS n_buckets FROM run_settings WHERE n_buckets > 0
),
sizes AS MATERIALIZED (
    SELECT n_buckets, (record_id % n_buckets + n_buckets) % n_buckets AS bucket, count(*) AS n
    FROM class_records, tried
    GROUP BY n_buckets, bucket
)
SELECT n_buckets, n_buckets - count(*) AS n_empty, max(n) AS max_partition_size,
       first(bucket ORDER BY n DESC, bucket) AS fullest_bucket,
       max(n) * n_buckets / sum(n) AS skew
FROM sizes
GROUP BY n_buckets
