-- Reference definitions (DuckDB) of the raw, staged, incident, daily and group
-- tables over the source tables ticket_rows and export_files, as of
-- 2024-07-01 00:00:00.  Query files are appended as the final SELECT.
WITH
extract AS (
    SELECT export_file, inc_business_service, inc_category, inc_number, inc_priority,
           inc_sla_due, inc_sys_created_on, inc_resolved_at, inc_assigned_to, inc_state,
           inc_cmdb_ci, inc_caller_id, inc_short_description, inc_assignment_group,
           inc_close_code, inc_close_notes,
           (epoch_us(inc_resolved_at) - epoch_us(inc_sys_created_on)) / 3600000000.0
               AS resolution_time_hours
    FROM ticket_rows
    WHERE sheet_name = 'Raw Data'
),
raw AS (
    SELECT export_file,
           nullif(inc_business_service, '') AS inc_business_service,
           nullif(inc_category, '') AS inc_category,
           nullif(inc_number, '') AS inc_number,
           nullif(inc_priority, '') AS inc_priority,
           nullif(inc_sla_due, '') AS inc_sla_due,
           inc_sys_created_on, inc_resolved_at,
           nullif(inc_assigned_to, '') AS inc_assigned_to,
           nullif(inc_state, '') AS inc_state,
           nullif(inc_cmdb_ci, '') AS inc_cmdb_ci,
           nullif(inc_caller_id, '') AS inc_caller_id,
           nullif(inc_short_description, '') AS inc_short_description,
           nullif(inc_assignment_group, '') AS inc_assignment_group,
           nullif(inc_close_code, '') AS inc_close_code,
           nullif(inc_close_notes, '') AS inc_close_notes,
           resolution_time_hours
    FROM extract
),
staged_base AS (
    SELECT inc_number AS incident_number, inc_business_service AS business_service,
           inc_category AS category, inc_state AS current_state,
           CASE inc_priority WHEN '1 - Critical' THEN 'Critical' WHEN '2 - High' THEN 'High'
                WHEN '3 - Moderate' THEN 'Moderate' WHEN '4 - Low' THEN 'Low'
                ELSE 'Unknown' END AS priority_level,
           CAST(CASE inc_priority WHEN '1 - Critical' THEN 1 WHEN '2 - High' THEN 2
                WHEN '3 - Moderate' THEN 3 WHEN '4 - Low' THEN 4 ELSE 999 END AS INTEGER) AS priority_rank,
           inc_sla_due AS sla_due, inc_sys_created_on AS created_at, inc_resolved_at AS resolved_at,
           inc_assigned_to AS assigned_to, inc_assignment_group AS assignment_group,
           inc_caller_id AS caller_id, inc_cmdb_ci AS configuration_item,
           inc_short_description AS short_description, inc_close_code AS close_code,
           inc_close_notes AS close_notes, resolution_time_hours
    FROM raw
    WHERE inc_number IS NOT NULL AND inc_sys_created_on IS NOT NULL
),
staged AS (
    SELECT incident_number, business_service, category, current_state, priority_level,
           priority_rank, sla_due, created_at, resolved_at, assigned_to, assignment_group,
           caller_id, configuration_item, short_description, close_code, close_notes,
           resolution_time_hours,
           resolution_time_hours / 8.0 AS resolution_time_business_days,
           CASE WHEN priority_level = 'Critical' AND resolution_time_hours <= 4 THEN 'Met'
                WHEN priority_level = 'High' AND resolution_time_hours <= 24 THEN 'Met'
                WHEN priority_level = 'Moderate' AND resolution_time_hours <= 72 THEN 'Met'
                WHEN priority_level = 'Low' AND resolution_time_hours <= 168 THEN 'Met'
                WHEN resolution_time_hours IS NULL THEN 'Unknown'
                ELSE 'Missed' END AS sla_status,
           CAST(created_at AS DATE) AS created_date,
           CAST(year(created_at) AS INTEGER) AS created_year,
           CAST(month(created_at) AS INTEGER) AS created_month,
           CAST(week(created_at) AS INTEGER) AS created_week,
           CAST(dayofweek(created_at) AS INTEGER) AS created_day_of_week,
           CAST(hour(created_at) AS INTEGER) AS created_hour,
           TIMESTAMP '2024-07-01 00:00:00' AS refreshed_at
    FROM staged_base
),
incidents_base AS (
    SELECT incident_number, category, priority_level, priority_rank, current_state,
           assignment_group, assigned_to, business_service, close_code, created_at,
           resolved_at, resolution_time_hours, resolution_time_business_days, sla_status,
           created_date, created_year, created_month, created_week, created_day_of_week,
           created_hour,
           CASE WHEN CAST(created_at AS DATE) = CAST(resolved_at AS DATE) THEN 'Same Day'
                WHEN resolved_at IS NULL THEN 'Unresolved'
                ELSE 'Multi-Day' END AS resolution_timeframe,
           CASE WHEN resolution_time_hours IS NULL THEN 'Unresolved'
                WHEN resolution_time_hours <= 1 THEN '≤ 1 hour'
                WHEN resolution_time_hours <= 4 THEN '1-4 hours'
                WHEN resolution_time_hours <= 24 THEN '4-24 hours'
                WHEN resolution_time_hours <= 72 THEN '1-3 days'
                WHEN resolution_time_hours <= 168 THEN '3-7 days'
                ELSE '> 1 week' END AS resolution_time_bucket,
           CASE WHEN resolution_time_hours <= 1 THEN 'FCR' ELSE 'Non-FCR' END AS fcr_flag,
           CASE WHEN created_hour BETWEEN 9 AND 17 AND created_day_of_week BETWEEN 1 AND 5
                THEN 'Business Hours' ELSE 'Off Hours' END AS created_during_business_hours,
           CASE WHEN current_state IN ('New', 'In Progress', 'On Hold')
                THEN CAST(date_sub('day', created_at, TIMESTAMP '2024-07-01 00:00:00') AS INTEGER)
                END AS days_open,
           CASE WHEN created_hour BETWEEN 6 AND 12 THEN 'Morning'
                WHEN created_hour BETWEEN 13 AND 18 THEN 'Afternoon'
                WHEN created_hour BETWEEN 19 AND 23 THEN 'Evening'
                ELSE 'Night' END AS time_of_day_created,
           CASE WHEN created_day_of_week IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend_flag
    FROM staged
),
incidents AS (
    SELECT incident_number, category, priority_level, priority_rank, current_state,
           assignment_group, assigned_to, business_service, close_code, created_at,
           resolved_at, resolution_time_hours, resolution_time_business_days, sla_status,
           created_date, created_year, created_month, created_week, created_day_of_week,
           created_hour, resolution_timeframe, resolution_time_bucket, fcr_flag,
           created_during_business_hours, days_open,
           CASE WHEN days_open IS NULL THEN NULL
                WHEN days_open <= 1 THEN 'New (≤ 1 day)'
                WHEN days_open <= 7 THEN 'Recent (1-7 days)'
                WHEN days_open <= 30 THEN 'Aging (1-4 weeks)'
                ELSE 'Critical Age (> 30 days)' END AS aging_bucket,
           time_of_day_created, weekend_flag
    FROM incidents_base
),
daily_counts AS (
    SELECT created_date,
           any_value(created_year) AS created_year, any_value(created_month) AS created_month,
           any_value(created_week) AS created_week, any_value(weekend_flag) AS weekend_flag,
           count(*) AS total_incidents,
           count(*) FILTER (WHERE current_state = 'Closed') AS incidents_closed,
           count(*) FILTER (WHERE current_state IN ('New', 'In Progress', 'On Hold')) AS incidents_open,
           count(*) FILTER (WHERE priority_level = 'Critical') AS critical_incidents,
           count(*) FILTER (WHERE priority_level = 'High') AS high_incidents,
           count(*) FILTER (WHERE priority_level = 'Moderate') AS moderate_incidents,
           count(*) FILTER (WHERE priority_level = 'Low') AS low_incidents,
           count(*) FILTER (WHERE category = 'Software') AS software_incidents,
           count(*) FILTER (WHERE category = 'Hardware-Infrastructure') AS hardware_incidents,
           count(*) FILTER (WHERE category = 'Workstation') AS workstation_incidents,
           count(*) FILTER (WHERE category = 'Network') AS network_incidents,
           avg(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS avg_resolution_time_hours,
           quantile_cont(resolution_time_hours, 0.5) FILTER (WHERE current_state = 'Closed') AS median_resolution_time_hours,
           quantile_cont(resolution_time_hours, 0.9) FILTER (WHERE current_state = 'Closed') AS p90_resolution_time_hours,
           min(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS min_resolution_time_hours,
           max(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS max_resolution_time_hours,
           count(*) FILTER (WHERE sla_status = 'Met') AS sla_met_count,
           count(*) FILTER (WHERE sla_status = 'Missed') AS sla_missed_count,
           count(*) FILTER (WHERE sla_status <> 'Unknown') AS sla_applicable_count,
           count(*) FILTER (WHERE fcr_flag = 'FCR') AS fcr_count,
           count(*) FILTER (WHERE resolution_timeframe = 'Same Day') AS same_day_resolutions,
           count(*) FILTER (WHERE created_during_business_hours = 'Business Hours') AS business_hours_incidents,
           count(*) FILTER (WHERE created_during_business_hours = 'Off Hours') AS off_hours_incidents
    FROM incidents
    GROUP BY created_date
),
daily AS (
    SELECT created_date, created_year, created_month, created_week, weekend_flag,
           total_incidents, incidents_closed, incidents_open, critical_incidents, high_incidents,
           moderate_incidents, low_incidents, software_incidents, hardware_incidents,
           workstation_incidents, network_incidents, avg_resolution_time_hours,
           median_resolution_time_hours, p90_resolution_time_hours, min_resolution_time_hours,
           max_resolution_time_hours, sla_met_count, sla_missed_count, sla_applicable_count,
           CASE WHEN sla_applicable_count > 0 THEN ((sla_met_count * 20000 + sla_applicable_count) // (2 * sla_applicable_count)) / 100.0::DOUBLE ELSE 0.0 END AS sla_compliance_pct,
           fcr_count,
           CASE WHEN incidents_closed > 0 THEN ((fcr_count * 20000 + incidents_closed) // (2 * incidents_closed)) / 100.0::DOUBLE ELSE 0.0 END AS fcr_rate_pct,
           same_day_resolutions,
           CASE WHEN incidents_closed > 0 THEN ((same_day_resolutions * 20000 + incidents_closed) // (2 * incidents_closed)) / 100.0::DOUBLE ELSE 0.0 END AS same_day_resolution_pct,
           business_hours_incidents, off_hours_incidents,
           CASE WHEN total_incidents > 0 THEN ((incidents_closed * 20000 + total_incidents) // (2 * total_incidents)) / 100.0::DOUBLE ELSE 0.0 END AS closure_rate_pct,
           CASE WHEN total_incidents > 0 THEN ((critical_incidents * 20000 + total_incidents) // (2 * total_incidents)) / 100.0::DOUBLE ELSE 0.0 END AS critical_incident_pct,
           CASE WHEN total_incidents > 0 THEN (((critical_incidents + high_incidents) * 20000 + total_incidents) // (2 * total_incidents)) / 100.0::DOUBLE ELSE 0.0 END AS high_priority_incident_pct,
           TIMESTAMP '2024-07-01 00:00:00' AS refreshed_at
    FROM daily_counts
),
group_counts AS (
    SELECT assignment_group,
           count(*) AS total_assigned_incidents,
           count(*) FILTER (WHERE current_state = 'Closed') AS incidents_resolved,
           count(*) FILTER (WHERE current_state IN ('New', 'In Progress', 'On Hold')) AS incidents_pending,
           count(*) FILTER (WHERE priority_level = 'Critical') AS critical_incidents,
           count(*) FILTER (WHERE priority_level = 'High') AS high_incidents,
           count(*) FILTER (WHERE category = 'Software') AS software_incidents,
           count(*) FILTER (WHERE category = 'Hardware-Infrastructure') AS hardware_incidents,
           count(*) FILTER (WHERE category = 'Workstation') AS workstation_incidents,
           count(*) FILTER (WHERE category = 'Network') AS network_incidents,
           avg(resolution_time_hours) FILTER (WHERE current_state = 'Closed') AS avg_resolution_time_hours,
           quantile_cont(resolution_time_hours, 0.5) FILTER (WHERE current_state = 'Closed') AS median_resolution_time_hours,
           quantile_cont(resolution_time_hours, 0.9) FILTER (WHERE current_state = 'Closed') AS p90_resolution_time_hours,
           count(*) FILTER (WHERE sla_status = 'Met') AS sla_met,
           count(*) FILTER (WHERE sla_status <> 'Unknown') AS sla_applicable,
           count(*) FILTER (WHERE fcr_flag = 'FCR' AND current_state = 'Closed') AS fcr_closed,
           count(*) FILTER (WHERE close_code = 'Other not on list') AS other_close_code,
           count(*) FILTER (WHERE close_code = 'User Education and Training') AS training_close_code,
           count(*) FILTER (WHERE close_code = 'Configuration Change') AS config_change_close_code,
           count(*) FILTER (WHERE close_code = 'No Fault Found') AS no_fault_close_code,
           avg(days_open) FILTER (WHERE current_state IN ('New', 'In Progress', 'On Hold')) AS avg_open_age_days,
           max(days_open) FILTER (WHERE current_state IN ('New', 'In Progress', 'On Hold')) AS max_open_age_days,
           min(created_date) AS first_incident_date,
           max(created_date) AS last_incident_date
    FROM incidents
    WHERE assignment_group IS NOT NULL
    GROUP BY assignment_group
),
group_rates AS (
    SELECT *,
           CASE WHEN total_assigned_incidents > 0 THEN ((incidents_resolved * 20000 + total_assigned_incidents) // (2 * total_assigned_incidents)) / 100.0::DOUBLE ELSE 0.0 END AS resolution_rate_pct,
           CASE WHEN sla_applicable > 0 THEN ((sla_met * 20000 + sla_applicable) // (2 * sla_applicable)) / 100.0::DOUBLE ELSE 0.0 END AS sla_compliance_pct,
           CASE WHEN incidents_resolved > 0 THEN ((fcr_closed * 20000 + incidents_resolved) // (2 * incidents_resolved)) / 100.0::DOUBLE ELSE 0.0 END AS fcr_rate_pct,
           CASE WHEN total_assigned_incidents > 0 THEN (((critical_incidents + high_incidents) * 20000 + total_assigned_incidents) // (2 * total_assigned_incidents)) / 100.0::DOUBLE ELSE 0.0 END AS high_priority_workload_pct,
           CASE greatest(software_incidents, hardware_incidents, workstation_incidents, network_incidents)
                WHEN software_incidents THEN 'Software'
                WHEN hardware_incidents THEN 'Hardware'
                WHEN workstation_incidents THEN 'Workstation'
                ELSE 'Network' END AS primary_specialization
    FROM group_counts
),
group_ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY total_assigned_incidents DESC, assignment_group) AS volume_rank,
           row_number() OVER (ORDER BY avg_resolution_time_hours ASC NULLS LAST, assignment_group) AS speed_rank,
           row_number() OVER (ORDER BY sla_compliance_pct DESC, assignment_group) AS sla_rank,
           row_number() OVER (ORDER BY fcr_rate_pct DESC, assignment_group) AS fcr_rank,
           CASE WHEN sla_compliance_pct >= 90 AND fcr_rate_pct >= 20 AND avg_resolution_time_hours <= 48 THEN 'High Performer'
                WHEN sla_compliance_pct >= 80 AND avg_resolution_time_hours <= 72 THEN 'Good Performer'
                WHEN sla_compliance_pct >= 70 THEN 'Average Performer'
                ELSE 'Needs Improvement' END AS performance_tier
    FROM group_rates
),
groups AS (
    SELECT assignment_group, total_assigned_incidents, incidents_resolved, incidents_pending,
           volume_rank, critical_incidents, high_incidents, high_priority_workload_pct,
           primary_specialization, software_incidents, hardware_incidents, workstation_incidents,
           network_incidents, avg_resolution_time_hours, median_resolution_time_hours,
           p90_resolution_time_hours, speed_rank, resolution_rate_pct, sla_compliance_pct,
           sla_rank, fcr_rate_pct, fcr_rank, avg_open_age_days, max_open_age_days,
           performance_tier, other_close_code, training_close_code, config_change_close_code,
           no_fault_close_code, first_incident_date, last_incident_date,
           TIMESTAMP '2024-07-01 00:00:00' AS refreshed_at
    FROM group_ranked
    WHERE total_assigned_incidents >= 5
)
