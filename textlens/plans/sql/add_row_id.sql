SELECT row_number() OVER (ORDER BY received_at, submission_id) AS row_id, submission_id, received_at
FROM submissions
