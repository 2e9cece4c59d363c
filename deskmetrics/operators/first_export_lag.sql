WITH snap AS (
  SELECT DISTINCT t.inc_number, t.export_file, f.exported_at, t.inc_state, t.inc_assignment_group, t.inc_sys_created_on
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL)
SELECT inc_number, min(inc_sys_created_on) AS created_at, min(exported_at) AS first_exported_at,
       (epoch_us(min(exported_at)) - epoch_us(min(inc_sys_created_on))) / 3600000000.0 AS lag_hours
FROM snap GROUP BY inc_number
