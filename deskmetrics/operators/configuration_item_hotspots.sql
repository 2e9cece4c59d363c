SELECT configuration_item,
       CAST(row_number() OVER (ORDER BY count(*) DESC, configuration_item) AS INTEGER) AS rank,
       count(*) AS total_incidents, count(DISTINCT incident_number) AS distinct_tickets,
       count(*) FILTER (WHERE priority_level IN ('Critical', 'High')) AS urgent_incidents
FROM staged WHERE configuration_item IS NOT NULL GROUP BY configuration_item
ORDER BY total_incidents DESC, configuration_item LIMIT 20
