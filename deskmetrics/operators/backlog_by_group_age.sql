SELECT assignment_group, aging_bucket, count(*) AS open_rows, max(days_open) AS max_days_open
FROM incidents WHERE current_state IN ('New', 'In Progress', 'On Hold') GROUP BY 1, 2
