SELECT label, count(*) AS n
FROM class_records
GROUP BY label
ORDER BY n DESC, label NULLS LAST
LIMIT 1
