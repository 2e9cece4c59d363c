WITH c AS (
  SELECT export_file,
         count(*) FILTER (WHERE sheet_name = 'Raw Data') AS raw_data_rows,
         count(*) FILTER (WHERE sheet_name <> 'Raw Data') AS other_sheet_rows
  FROM ticket_rows GROUP BY export_file)
SELECT f.file_name, f.source_system,
       coalesce(c.raw_data_rows, 0) AS raw_data_rows, coalesce(c.other_sheet_rows, 0) AS other_sheet_rows,
       f.declared_rows,
       CASE WHEN f.declared_rows IS NULL THEN NULL ELSE f.declared_rows = coalesce(c.raw_data_rows, 0) END AS rows_match,
       (epoch_us(f.delivered_at) - epoch_us(f.exported_at)) / 3600000000.0 AS delivery_delay_hours,
       EXISTS (SELECT 1 FROM export_files g WHERE g.source_system = f.source_system
               AND g.exported_at > f.exported_at AND g.delivered_at < f.delivered_at) AS delivered_out_of_order
FROM export_files f LEFT JOIN c ON c.export_file = f.file_name
