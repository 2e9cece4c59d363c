SELECT inc_category AS category, count(*) AS count,
       CASE WHEN ((SELECT count(*) FROM raw)) > 0 THEN (((count(*)) * 20000 + ((SELECT count(*) FROM raw))) // (2 * ((SELECT count(*) FROM raw)))) / 100.0::DOUBLE ELSE 0.0 END AS percentage
FROM raw GROUP BY inc_category ORDER BY count DESC, category ASC NULLS LAST
