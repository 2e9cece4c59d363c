WITH s AS (
  SELECT t.*, f.exported_at,
         row_number() OVER (PARTITION BY t.inc_number ORDER BY f.exported_at DESC, t.export_file DESC) AS rn,
         count(*) OVER (PARTITION BY t.inc_number) AS snapshot_count
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL)
SELECT inc_number, inc_business_service, inc_category, inc_priority, inc_sla_due, inc_sys_created_on,
       inc_resolved_at, inc_assigned_to, inc_state, inc_cmdb_ci, inc_caller_id, inc_short_description,
       inc_assignment_group, inc_close_code, inc_close_notes, export_file, exported_at, snapshot_count
FROM s WHERE rn = 1
