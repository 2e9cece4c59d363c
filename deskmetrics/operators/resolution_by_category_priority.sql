SELECT inc_category, inc_priority,
       avg((epoch_us(inc_resolved_at) - epoch_us(inc_sys_created_on)) / 1000000.0) AS avg_resolution_seconds
FROM raw GROUP BY inc_category, inc_priority
