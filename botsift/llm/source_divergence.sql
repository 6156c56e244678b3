-- Distances between the sources of each language, and each source's most typical words.
WITH named AS (
    SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source
    FROM documents
), words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM named
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), lang_size AS (
    SELECT lang, sum(n) AS total, count(*) AS v FROM kept GROUP BY ALL
), grouped AS (
    SELECT DISTINCT lang, source FROM named
), counted AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, coalesce(w.n, 0) AS n
    FROM grouped g JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) w USING (lang, source, term)
), shares AS (
    SELECT c.lang, c.source, c.term, c.n,
           1 + (1000000000::HUGEINT * (c.n + 2))
               // (sum(c.n) OVER (PARTITION BY c.lang, c.source) + 2 * s.v)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (c.lang_n + 2)) // (s.total + 2 * s.v)::HUGEINT AS q
    FROM counted c JOIN lang_size s USING (lang)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM grouped a JOIN grouped b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), typical AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
    FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM typical)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
