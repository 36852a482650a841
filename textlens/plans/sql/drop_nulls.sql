SELECT submission_id, lang, channel, text
FROM submissions
WHERE text IS NOT NULL AND lang IS NOT NULL AND channel IS NOT NULL
