WITH snap AS (
  SELECT DISTINCT t.inc_number, t.export_file, f.exported_at, t.inc_state, t.inc_assignment_group, t.inc_sys_created_on
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS snapshot_date
         FROM range((SELECT min(CAST(exported_at AS DATE)) FROM export_files),
                    (SELECT max(CAST(exported_at AS DATE)) FROM export_files) + INTERVAL 1 DAY,
                    INTERVAL 1 DAY) t(d)),
newest AS (
  SELECT d.snapshot_date, s.inc_number, arg_max_null(s.inc_state, (s.exported_at, s.export_file)) AS state
  FROM days d JOIN snap s ON s.exported_at < d.snapshot_date + INTERVAL 1 DAY
  GROUP BY d.snapshot_date, s.inc_number)
SELECT d.snapshot_date,
       count(n.inc_number) AS tickets_seen,
       count(*) FILTER (WHERE n.state IN ('New', 'In Progress', 'On Hold')) AS open_tickets
FROM days d LEFT JOIN newest n ON n.snapshot_date = d.snapshot_date
GROUP BY d.snapshot_date
