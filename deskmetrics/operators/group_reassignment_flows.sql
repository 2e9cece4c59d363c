WITH snap AS (
  SELECT DISTINCT t.inc_number, t.export_file, f.exported_at, t.inc_state, t.inc_assignment_group, t.inc_sys_created_on
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL),
o AS (
  SELECT inc_number, lag(inc_assignment_group) OVER w AS from_group, inc_assignment_group AS to_group,
         row_number() OVER w AS seq
  FROM snap WINDOW w AS (PARTITION BY inc_number ORDER BY exported_at, export_file))
SELECT from_group, to_group, count(*) AS handovers, count(DISTINCT inc_number) AS tickets
FROM o WHERE seq > 1 AND from_group IS DISTINCT FROM to_group GROUP BY from_group, to_group
