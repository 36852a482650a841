-- Blank-separated pieces with every non-letter deleted, empty pieces dropped.
WITH s AS (SELECT DISTINCT submission_id, text FROM submissions)
SELECT submission_id,
       CASE WHEN text IS NULL THEN NULL ELSE
         list_filter(list_transform(string_split_regex(text, '[ \t\r\n]+'),
                                    lambda p: regexp_replace(p, '[^A-Za-z]', '', 'g')),
                     lambda p: p <> '')
       END AS normalized
FROM s
