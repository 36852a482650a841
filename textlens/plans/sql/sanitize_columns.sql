-- The review table unchanged in values and rows (only column names change).
SELECT * FROM review_facts
