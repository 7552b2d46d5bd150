SELECT label, count(*) AS n FROM class_records GROUP BY label
