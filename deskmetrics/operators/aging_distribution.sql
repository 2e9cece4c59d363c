SELECT aging_bucket, count(*) AS count,
       CASE WHEN ((SELECT count(*) FROM incidents WHERE current_state IN ('New', 'In Progress', 'On Hold'))) > 0 THEN (((count(*)) * 20000 + ((SELECT count(*) FROM incidents WHERE current_state IN ('New', 'In Progress', 'On Hold')))) // (2 * ((SELECT count(*) FROM incidents WHERE current_state IN ('New', 'In Progress', 'On Hold'))))) / 100.0::DOUBLE ELSE 0.0 END AS pct
FROM incidents WHERE current_state IN ('New', 'In Progress', 'On Hold') GROUP BY aging_bucket
