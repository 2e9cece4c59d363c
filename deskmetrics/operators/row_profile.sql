SELECT count(*) AS row_count,
       ['export_file', 'inc_business_service', 'inc_category', 'inc_number', 'inc_priority',
        'inc_sla_due', 'inc_sys_created_on', 'inc_resolved_at', 'inc_assigned_to', 'inc_state',
        'inc_cmdb_ci', 'inc_caller_id', 'inc_short_description', 'inc_assignment_group',
        'inc_close_code', 'inc_close_notes', 'resolution_time_hours'] AS column_names
FROM extract
