-- Term counts per submission over the vocabulary of the 262,144 most frequent tokens.
WITH s AS (SELECT DISTINCT submission_id, text FROM submissions WHERE text IS NOT NULL),
t AS (SELECT submission_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM s),
v AS (SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_index FROM t GROUP BY term)
SELECT submission_id, CAST(term_index AS INTEGER) AS term_index, term, CAST(count(*) AS DOUBLE) AS count
FROM t JOIN v USING (term) WHERE term_index < 262144 GROUP BY ALL
