WITH s AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.inc_number ORDER BY f.exported_at DESC, t.export_file DESC) AS rn
  FROM ticket_rows t JOIN export_files f ON t.export_file = f.file_name
  WHERE t.sheet_name = 'Raw Data' AND t.inc_number IS NOT NULL),
w AS (
  SELECT *, list_distinct(list_filter(regexp_extract_all(lower(inc_short_description), '[\p{L}\p{Nd}]+'),
                                      lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS words
  FROM s WHERE rn = 1),
p AS (
  SELECT o.inc_number, c.inc_number AS suggested_number, c.inc_resolved_at, c.inc_close_code, c.inc_close_notes,
         len(list_intersect(o.words, c.words)) AS common, len(o.words) + len(c.words) - common AS either
  FROM w o JOIN w c ON o.inc_state IN ('New', 'In Progress', 'On Hold') AND c.inc_state = 'Closed' AND c.inc_close_notes IS NOT NULL
  WHERE len(o.words) > 0 AND len(c.words) > 0 AND 2 * common >= either),
r AS (
  SELECT *, common / either AS similarity,
         row_number() OVER (PARTITION BY inc_number ORDER BY common / either DESC, inc_resolved_at DESC NULLS LAST, suggested_number) AS suggestion_rank
  FROM p)
SELECT inc_number, suggestion_rank::INT AS suggestion_rank, suggested_number, similarity, inc_close_code, inc_close_notes
FROM r WHERE suggestion_rank <= 3
