-- Every submission row with the first reason it is bad, or null when it is good.
SELECT submission_id, user_handle, submitted_at, received_at, text,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'no_text'
            WHEN length(text) > 1000 THEN 'too_long'
            WHEN received_at < submitted_at THEN 'clock_skew' END AS reason
FROM submissions
