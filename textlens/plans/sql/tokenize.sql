SELECT DISTINCT submission_id,
       regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens,
       CAST(len(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS INTEGER) AS n_tokens
FROM submissions
