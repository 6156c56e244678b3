WITH lines AS (
  SELECT path, line_no, line, 'accounts' AS kind FROM account_lines
  UNION ALL
  SELECT path, line_no, line, 'posts' AS kind FROM post_lines
), counted AS (
  SELECT *, CASE WHEN line = '' THEN 0 ELSE len(string_split(line, chr(9))) END AS n_fields FROM lines
), hist AS (
  SELECT path, kind, n_fields, count(*) AS c FROM counted GROUP BY ALL
), widths AS (
  SELECT path, kind, max_by(n_fields, c * 1000000 + n_fields) AS width
  FROM hist WHERE n_fields > 0 GROUP BY path, kind
), prof AS (
  SELECT h.path, h.kind, w.width, sum(h.c) AS physical_lines,
         coalesce(sum(h.c) FILTER (WHERE h.n_fields > 0 AND h.n_fields <= w.width), 0) AS loaded_lines
  FROM hist h LEFT JOIN widths w USING (path, kind) GROUP BY h.path, h.kind, w.width
), gate AS (
  SELECT s.path, s.kind, s.label, s.source_rank, p.width::INTEGER AS width,
         CASE WHEN p.width IS NULL THEN 'no_data'
              WHEN p.width = CASE s.kind WHEN 'accounts' THEN 8 ELSE 4 END THEN 'accepted'
              ELSE 'wrong_width' END AS status
  FROM source_files s LEFT JOIN prof p USING (path, kind)
)
SELECT path, kind, label, source_rank, width, status FROM gate
