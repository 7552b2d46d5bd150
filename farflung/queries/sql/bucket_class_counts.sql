SELECT (record_id % 16 + 16) % 16 AS bucket, label, count(*) AS n
FROM class_records
GROUP BY bucket, label
