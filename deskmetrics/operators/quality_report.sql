WITH checks AS (
  SELECT 'raw' AS table_name, 'inc_number' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw WHERE inc_number IS NULL) AS failures
  UNION ALL SELECT 'raw', 'inc_sys_created_on', 'not_null', (SELECT count(*) FROM raw WHERE inc_sys_created_on IS NULL)
  UNION ALL SELECT 'raw', 'inc_category', 'not_null', (SELECT count(*) FROM raw WHERE inc_category IS NULL)
  UNION ALL SELECT 'raw', 'inc_priority', 'not_null', (SELECT count(*) FROM raw WHERE inc_priority IS NULL)
  UNION ALL SELECT 'raw', 'inc_state', 'not_null', (SELECT count(*) FROM raw WHERE inc_state IS NULL)
  UNION ALL SELECT 'raw', 'inc_number', 'unique', (SELECT count(*) FROM (SELECT inc_number FROM raw WHERE inc_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'raw', 'inc_category', 'accepted_values', (SELECT count(DISTINCT inc_category) FROM raw WHERE inc_category NOT IN ('Software', 'Hardware-Infrastructure', 'Workstation', 'Finance', 'Network', 'Business Service', 'Collaboration', 'Facilities', 'Hardware'))
  UNION ALL SELECT 'raw', 'inc_priority', 'accepted_values', (SELECT count(DISTINCT inc_priority) FROM raw WHERE inc_priority NOT IN ('1 - Critical', '2 - High', '3 - Moderate', '4 - Low'))
  UNION ALL SELECT 'raw', 'inc_state', 'accepted_values', (SELECT count(DISTINCT inc_state) FROM raw WHERE inc_state NOT IN ('New', 'In Progress', 'On Hold', 'Closed', 'Canceled'))
  UNION ALL SELECT 'raw', 'resolution_time_hours', 'expression', (SELECT count(*) FROM raw WHERE resolution_time_hours < 0)
  UNION ALL SELECT 'staged', 'incident_number', 'not_null', (SELECT count(*) FROM staged WHERE incident_number IS NULL)
  UNION ALL SELECT 'staged', 'priority_level', 'not_null', (SELECT count(*) FROM staged WHERE priority_level IS NULL)
  UNION ALL SELECT 'staged', 'category', 'not_null', (SELECT count(*) FROM staged WHERE category IS NULL)
  UNION ALL SELECT 'staged', 'current_state', 'not_null', (SELECT count(*) FROM staged WHERE current_state IS NULL)
  UNION ALL SELECT 'staged', 'created_at', 'not_null', (SELECT count(*) FROM staged WHERE created_at IS NULL)
  UNION ALL SELECT 'staged', 'incident_number', 'unique', (SELECT count(*) FROM (SELECT incident_number FROM staged WHERE incident_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'staged', 'priority_level', 'accepted_values', (SELECT count(DISTINCT priority_level) FROM staged WHERE priority_level NOT IN ('Critical', 'High', 'Moderate', 'Low', 'Unknown'))
  UNION ALL SELECT 'staged', 'sla_status', 'accepted_values', (SELECT count(DISTINCT sla_status) FROM staged WHERE sla_status NOT IN ('Met', 'Missed', 'Unknown'))
  UNION ALL SELECT 'staged', 'resolution_time_hours', 'expression', (SELECT count(*) FROM staged WHERE resolution_time_hours < 0)
  UNION ALL SELECT 'incidents', 'incident_number', 'not_null', (SELECT count(*) FROM incidents WHERE incident_number IS NULL)
  UNION ALL SELECT 'incidents', 'incident_number', 'unique', (SELECT count(*) FROM (SELECT incident_number FROM incidents WHERE incident_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'incidents', 'resolution_timeframe', 'accepted_values', (SELECT count(DISTINCT resolution_timeframe) FROM incidents WHERE resolution_timeframe NOT IN ('Same Day', 'Multi-Day', 'Unresolved'))
  UNION ALL SELECT 'incidents', 'fcr_flag', 'accepted_values', (SELECT count(DISTINCT fcr_flag) FROM incidents WHERE fcr_flag NOT IN ('FCR', 'Non-FCR'))
  UNION ALL SELECT 'incidents', 'aging_bucket', 'accepted_values', (SELECT count(DISTINCT aging_bucket) FROM incidents WHERE aging_bucket NOT IN ('New (≤ 1 day)', 'Recent (1-7 days)', 'Aging (1-4 weeks)', 'Critical Age (> 30 days)'))
  UNION ALL SELECT 'daily', 'created_date', 'not_null', (SELECT count(*) FROM daily WHERE created_date IS NULL)
  UNION ALL SELECT 'daily', 'total_incidents', 'not_null', (SELECT count(*) FROM daily WHERE total_incidents IS NULL)
  UNION ALL SELECT 'daily', 'created_date', 'unique', (SELECT count(*) FROM (SELECT created_date FROM daily WHERE created_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'daily', 'total_incidents', 'expression', (SELECT count(*) FROM daily WHERE NOT (total_incidents >= 0))
  UNION ALL SELECT 'daily', 'sla_compliance_pct', 'expression', (SELECT count(*) FROM daily WHERE NOT (sla_compliance_pct BETWEEN 0 AND 100))
  UNION ALL SELECT 'daily', 'closure_rate_pct', 'expression', (SELECT count(*) FROM daily WHERE NOT (closure_rate_pct BETWEEN 0 AND 100))
  UNION ALL SELECT 'groups', 'assignment_group', 'not_null', (SELECT count(*) FROM groups WHERE assignment_group IS NULL)
  UNION ALL SELECT 'groups', 'total_assigned_incidents', 'not_null', (SELECT count(*) FROM groups WHERE total_assigned_incidents IS NULL)
  UNION ALL SELECT 'groups', 'assignment_group', 'unique', (SELECT count(*) FROM (SELECT assignment_group FROM groups WHERE assignment_group IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'groups', 'performance_tier', 'accepted_values', (SELECT count(DISTINCT performance_tier) FROM groups WHERE performance_tier NOT IN ('High Performer', 'Good Performer', 'Average Performer', 'Needs Improvement'))
  UNION ALL SELECT 'groups', 'total_assigned_incidents', 'expression', (SELECT count(*) FROM groups WHERE NOT (total_assigned_incidents >= 5))
  UNION ALL SELECT 'groups', 'sla_compliance_pct', 'expression', (SELECT count(*) FROM groups WHERE NOT (sla_compliance_pct BETWEEN 0 AND 100))
)
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
