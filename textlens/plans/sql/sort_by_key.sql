SELECT row_number() OVER (ORDER BY submission_id, received_at) AS ordinal, submission_id, received_at
FROM submissions
