SELECT 'inc_category' AS column_name, inc_category AS value, count(*) AS rows FROM raw
WHERE inc_category IS NOT NULL AND inc_category NOT IN ('Software', 'Hardware-Infrastructure', 'Workstation', 'Finance', 'Network', 'Business Service', 'Collaboration', 'Facilities', 'Hardware')
GROUP BY inc_category
UNION ALL
SELECT 'inc_priority', inc_priority, count(*) FROM raw
WHERE inc_priority IS NOT NULL AND inc_priority NOT IN ('1 - Critical', '2 - High', '3 - Moderate', '4 - Low')
GROUP BY inc_priority
UNION ALL
SELECT 'inc_state', inc_state, count(*) FROM raw
WHERE inc_state IS NOT NULL AND inc_state NOT IN ('New', 'In Progress', 'On Hold', 'Closed', 'Canceled')
GROUP BY inc_state
