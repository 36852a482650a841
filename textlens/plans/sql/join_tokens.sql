-- Each distinct submission's lemmas joined with single spaces.
WITH lem AS (
  SELECT form, lemma FROM (
    SELECT form, lemma, row_number() OVER (PARTITION BY form ORDER BY rank, lemma) AS rn FROM lemma_dict)
  WHERE rn = 1),
s AS (SELECT DISTINCT submission_id, text FROM submissions),
t AS (SELECT submission_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks FROM s),
p AS (SELECT submission_id, i, toks[i] AS tok FROM t, unnest(range(1, len(toks) + 1)) AS r(i)),
l AS (SELECT p.submission_id, string_agg(coalesce(lem.lemma, p.tok), ' ' ORDER BY p.i) AS joined
      FROM p LEFT JOIN lem ON lem.form = p.tok GROUP BY p.submission_id)
SELECT t.submission_id,
       CASE WHEN t.toks IS NULL THEN NULL ELSE coalesce(l.joined, '') END AS joined
FROM t LEFT JOIN l USING (submission_id)
