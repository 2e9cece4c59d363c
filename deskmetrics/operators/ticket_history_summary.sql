WITH snap AS (
  SELECT DISTINCT t.inc_number, t.export_file, f.exported_at, t.inc_state, t.inc_assignment_group, t.inc_sys_created_on
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL),
o AS (
  SELECT *, lag(inc_state) OVER w AS prev_state, lag(inc_assignment_group) OVER w AS prev_group,
         row_number() OVER w AS seq,
         max(CASE WHEN inc_state = 'Closed' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_before
  FROM snap WINDOW w AS (PARTITION BY inc_number ORDER BY exported_at, export_file))
SELECT inc_number, count(*) AS snapshots, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       arg_min_null(inc_state, (exported_at, export_file)) AS first_state,
       arg_max_null(inc_state, (exported_at, export_file)) AS last_state,
       count(*) FILTER (WHERE seq > 1 AND inc_state IS DISTINCT FROM prev_state) AS state_changes,
       count(*) FILTER (WHERE seq > 1 AND inc_assignment_group IS DISTINCT FROM prev_group) AS group_changes,
       coalesce(bool_or(inc_state IN ('New', 'In Progress', 'On Hold') AND closed_before = 1), false) AS reopened
FROM o GROUP BY inc_number
