WITH cur AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.inc_number ORDER BY f.exported_at DESC, t.export_file DESC) AS rn
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL),
c AS (
  SELECT inc_number, nullif(inc_assignment_group, '') AS assignment_group,
         CASE inc_priority WHEN '1 - Critical' THEN 'Critical' WHEN '2 - High' THEN 'High'
              WHEN '3 - Moderate' THEN 'Moderate' WHEN '4 - Low' THEN 'Low' ELSE 'Unknown' END AS priority_level,
         nullif(inc_state, '') AS current_state, inc_sys_created_on AS created_at
  FROM cur WHERE rn = 1 AND inc_sys_created_on IS NOT NULL AND nullif(inc_number, '') IS NOT NULL),
o AS (
  SELECT incident_number, assignment_group, priority_level, current_state, created_at,
         CASE priority_level WHEN 'Critical' THEN 4.0 WHEN 'High' THEN 24.0 WHEN 'Moderate' THEN 72.0
              WHEN 'Low' THEN 168.0 END AS sla_target_hours,
         (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(created_at)) / 3600000000.0 AS hours_open
  FROM (SELECT inc_number AS incident_number, * FROM c)
  WHERE current_state IN ('New', 'In Progress', 'On Hold'))
SELECT *, sla_target_hours - hours_open AS hours_left, coalesce(hours_open > sla_target_hours, false) AS breached FROM o
