WITH stop AS (SELECT DISTINCT lower(trim(word)) AS w FROM word_lists WHERE list_name = 'stop' AND lang = 'en'),
s AS (SELECT DISTINCT submission_id, text FROM submissions WHERE text IS NOT NULL),
t AS (SELECT DISTINCT submission_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM s)
SELECT term, count(*) AS df FROM t WHERE term NOT IN (SELECT w FROM stop) GROUP BY term
