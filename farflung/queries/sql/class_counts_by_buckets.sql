SELECT label, sum(n)::BIGINT AS n
FROM (SELECT label, count(*) AS n FROM class_records GROUP BY record_id % 16, label)
GROUP BY label
