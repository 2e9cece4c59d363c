WITH f AS (
    SELECT filter_id, chart, priority_levels, categories,
           coalesce(date_from, CASE chart WHEN 'aging_distribution' THEN DATE '0001-01-01'
                                         WHEN 'weekly_sla_trend' THEN DATE '2024-04-08' ELSE DATE '2024-06-01' END) AS d0,
           coalesce(date_to, CASE chart WHEN 'aging_distribution' THEN DATE '9999-12-31' ELSE DATE '2024-07-01' END) AS d1
    FROM saved_filters
),
m AS (
    SELECT f.filter_id, i.incident_number
    FROM f JOIN incidents i
      ON i.created_date >= f.d0 AND i.created_date < f.d1
     AND (f.priority_levels IS NULL OR list_contains(f.priority_levels, i.priority_level))
     AND (f.categories IS NULL OR (i.category IS NOT NULL AND list_contains(f.categories, i.category)))
)
SELECT f.filter_id, f.chart,
       (SELECT count(*) FROM m WHERE m.filter_id = f.filter_id) AS matched_rows,
       (SELECT count(DISTINCT incident_number) FROM m WHERE m.filter_id = f.filter_id) AS matched_tickets
FROM f
