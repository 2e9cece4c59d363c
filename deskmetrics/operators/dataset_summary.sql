WITH f AS (
  SELECT count(*) AS rows, count(DISTINCT incident_number) AS uniq,
         min(created_date) AS first, max(created_date) AS last,
         avg(resolution_time_hours) AS mean,
         quantile_cont(resolution_time_hours, 0.5) AS median,
         count(*) FILTER (WHERE sla_status = 'Met') AS met,
         count(*) FILTER (WHERE sla_status = 'Missed') AS missed,
         count(*) FILTER (WHERE priority_level = 'Critical') AS critical,
         count(*) FILTER (WHERE priority_level = 'High') AS high,
         count(*) FILTER (WHERE category = 'Software') AS software,
         count(*) FILTER (WHERE category = 'Hardware-Infrastructure') AS hardware,
         count(*) FILTER (WHERE current_state = 'Closed') AS closed
  FROM staged),
top_group AS (SELECT assignment_group AS v FROM staged WHERE assignment_group IS NOT NULL
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
top_code AS (SELECT close_code AS v FROM staged WHERE close_code IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT metric, value FROM (
  SELECT 1 AS k, 'Total Records' AS metric, CAST(rows AS VARCHAR) AS value FROM f
  UNION ALL SELECT 2, 'Unique Incidents', CAST(uniq AS VARCHAR) FROM f
  UNION ALL SELECT 3, 'Date Range Start', strftime(first, '%Y-%m-%d') FROM f
  UNION ALL SELECT 4, 'Date Range End', strftime(last, '%Y-%m-%d') FROM f
  UNION ALL SELECT 5, 'Average Resolution Time (Hours)', printf('%.2f', round(mean, 2)) FROM f
  UNION ALL SELECT 6, 'Median Resolution Time (Hours)', printf('%.2f', round(median, 2)) FROM f
  UNION ALL SELECT 7, 'SLA Targets Met (%)', printf('%.2f', CASE WHEN (met + missed) > 0 THEN (((met) * 20000 + (met + missed)) // (2 * (met + missed))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 8, 'Critical Priority (%)', printf('%.2f', CASE WHEN (rows) > 0 THEN (((critical) * 20000 + (rows)) // (2 * (rows))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 9, 'High Priority (%)', printf('%.2f', CASE WHEN (rows) > 0 THEN (((high) * 20000 + (rows)) // (2 * (rows))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 10, 'Software Category (%)', printf('%.2f', CASE WHEN (rows) > 0 THEN (((software) * 20000 + (rows)) // (2 * (rows))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 11, 'Hardware Category (%)', printf('%.2f', CASE WHEN (rows) > 0 THEN (((hardware) * 20000 + (rows)) // (2 * (rows))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 12, 'Closed Status (%)', printf('%.2f', CASE WHEN (rows) > 0 THEN (((closed) * 20000 + (rows)) // (2 * (rows))) / 100.0::DOUBLE ELSE 0.0 END) FROM f
  UNION ALL SELECT 13, 'Top Assignment Group', (SELECT v FROM top_group)
  UNION ALL SELECT 14, 'Most Common Close Code', (SELECT v FROM top_code)
) ORDER BY k
