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
), scanned AS (
  SELECT c.path, c.line_no, string_split(c.line, chr(9)) AS split
  FROM counted c JOIN prof p USING (path, kind)
  WHERE c.kind = 'accounts' AND c.n_fields > 0 AND c.n_fields <= p.width
), fields AS (
  SELECT path, line_no,
       CASE WHEN split[1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[1] END AS user_id,
       CASE WHEN split[2] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[2] END AS created_at,
       CASE WHEN split[3] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[3] END AS collected_at,
       CASE WHEN split[4] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[4] END AS followings,
       CASE WHEN split[5] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[5] END AS followers,
       CASE WHEN split[6] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[6] END AS post_count,
       CASE WHEN split[7] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[7] END AS screen_name_length,
       CASE WHEN split[8] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE split[8] END AS description_length
  FROM scanned
)
SELECT f.*, g.label, g.source_rank
FROM (SELECT path, line_no, CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN try_cast(user_id AS BIGINT) END AS user_id, created_at, collected_at, followings, followers, post_count, CASE WHEN regexp_full_match(screen_name_length, '[+-]?[0-9]+') THEN try_cast(screen_name_length AS BIGINT) END AS screen_name_length, CASE WHEN regexp_full_match(description_length, '[+-]?[0-9]+') THEN try_cast(description_length AS BIGINT) END AS description_length FROM fields) f
JOIN gate g ON g.path = f.path AND g.kind = 'accounts' AND g.status = 'accepted'
