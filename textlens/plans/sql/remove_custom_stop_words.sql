-- Tokens without the stop words of the row's language plus the all-language words.
WITH w AS (SELECT DISTINCT lower(trim(lang)) AS lang, lower(trim(word)) AS word FROM word_lists
           WHERE list_name = 'stop' AND lower(trim(word)) <> ''),
s AS (SELECT DISTINCT submission_id, lower(trim(lang)) AS lang, text FROM submissions),
langs AS (SELECT DISTINCT lang FROM s),
stops AS (SELECT l.lang, coalesce(list(w.word) FILTER (WHERE w.word IS NOT NULL), []) AS words
          FROM langs l LEFT JOIN w ON w.lang IS NULL OR w.lang = l.lang GROUP BY l.lang)
SELECT submission_id, s.lang,
       CASE WHEN text IS NULL THEN NULL ELSE
         list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda t: NOT list_contains(words, t))
       END AS content
FROM s JOIN stops ON stops.lang IS NOT DISTINCT FROM s.lang
