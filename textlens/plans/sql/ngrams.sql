-- Word trigrams of each distinct submission's tokens.
WITH s AS (SELECT DISTINCT submission_id, text, regexp_extract_all(lower(text), '[a-z0-9_]+') AS t FROM submissions)
SELECT submission_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE list_transform(range(1, greatest(len(t) - 1, 1)), lambda i: array_to_string(t[i:i + 2], ' '))
       END AS grams
FROM s
