SELECT row_number() OVER (ORDER BY label NULLS LAST) - 1 AS pos, label, count(*) AS n
FROM class_records
GROUP BY label
