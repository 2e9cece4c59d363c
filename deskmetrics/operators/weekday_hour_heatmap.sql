SELECT created_day_of_week, created_hour, count(*) AS count FROM incidents GROUP BY 1, 2
