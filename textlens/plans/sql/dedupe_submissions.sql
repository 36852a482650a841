SELECT DISTINCT submission_id, user_handle, thread_id, submitted_at, received_at, channel, lang, text
FROM submissions
