WITH stop AS (SELECT list(DISTINCT lower(trim(word))) AS ws FROM word_lists WHERE list_name = 'stop' AND lang = 'en'),
s AS (SELECT DISTINCT submission_id, text FROM submissions)
SELECT submission_id,
       CASE WHEN text IS NULL THEN NULL ELSE
         list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda t: NOT list_contains(ws, t))
       END AS content
FROM s, stop
