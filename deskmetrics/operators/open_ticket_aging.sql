SELECT aging_bucket, count(*) AS count FROM incidents
WHERE current_state IN ('New', 'In Progress', 'On Hold') GROUP BY aging_bucket
