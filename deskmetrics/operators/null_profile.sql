WITH s AS (SELECT * EXCLUDE (sheet_name) FROM ticket_rows WHERE sheet_name = 'Raw Data'),
u AS (UNPIVOT (SELECT count(*) - count(export_file) AS export_file,
                      count(*) - count(inc_business_service) AS inc_business_service,
                      count(*) - count(inc_category) AS inc_category,
                      count(*) - count(inc_number) AS inc_number,
                      count(*) - count(inc_priority) AS inc_priority,
                      count(*) - count(inc_sla_due) AS inc_sla_due,
                      count(*) - count(inc_sys_created_on) AS inc_sys_created_on,
                      count(*) - count(inc_resolved_at) AS inc_resolved_at,
                      count(*) - count(inc_assigned_to) AS inc_assigned_to,
                      count(*) - count(inc_state) AS inc_state,
                      count(*) - count(inc_cmdb_ci) AS inc_cmdb_ci,
                      count(*) - count(inc_caller_id) AS inc_caller_id,
                      count(*) - count(inc_short_description) AS inc_short_description,
                      count(*) - count(inc_assignment_group) AS inc_assignment_group,
                      count(*) - count(inc_close_code) AS inc_close_code,
                      count(*) - count(inc_close_notes) AS inc_close_notes FROM s)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count FROM u WHERE null_count > 0
