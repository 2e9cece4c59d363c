SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE sla_status IS DISTINCT FROM
           CASE WHEN priority_level = 'Critical' AND h <= 4 THEN 'Met'
                WHEN priority_level = 'High' AND h <= 24 THEN 'Met'
                WHEN priority_level = 'Moderate' AND h <= 72 THEN 'Met'
                WHEN priority_level = 'Low' AND h <= 168 THEN 'Met'
                WHEN h IS NULL THEN 'Unknown' ELSE 'Missed' END) AS mismatches
FROM (SELECT *, (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 AS h FROM staged)
