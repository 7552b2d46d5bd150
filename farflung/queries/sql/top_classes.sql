SELECT row_number() OVER (ORDER BY n DESC, label NULLS LAST) - 1 AS pos,
       label, n, n / sum(n) OVER () AS share
FROM (SELECT label, count(*) AS n FROM class_records GROUP BY label)
QUALIFY pos < 10
