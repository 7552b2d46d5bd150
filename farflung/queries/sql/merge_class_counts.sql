SELECT label, count(*) AS n, count(DISTINCT arrived_at::DATE) AS n_days,
       min(arrived_at::DATE) AS first_day, max(arrived_at::DATE) AS last_day
FROM class_records
GROUP BY label
