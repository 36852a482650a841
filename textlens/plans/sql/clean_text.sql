SELECT DISTINCT submission_id,
       regexp_replace(text, '[^A-Za-z ]', '', 'g') AS clean,
       regexp_replace(text, '[^\p{L} ]', '', 'g') AS clean_unicode
FROM submissions
