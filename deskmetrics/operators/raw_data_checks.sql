SELECT (SELECT count(*) FROM (SELECT inc_number FROM extract GROUP BY inc_number HAVING count(*) > 1)) AS duplicate_numbers,
       (SELECT count(*) FROM extract WHERE resolution_time_hours > 720 OR resolution_time_hours < 0) AS duration_outliers
