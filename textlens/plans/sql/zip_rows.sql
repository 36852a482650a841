WITH l AS (SELECT row_number() OVER (ORDER BY fit_id) AS position, fit_id AS left_fit_id, label FROM regression_fits),
r AS (SELECT row_number() OVER (ORDER BY fit_id DESC) AS position, fit_id AS right_fit_id, fitted FROM regression_fits)
SELECT position, left_fit_id, label, right_fit_id, fitted FROM l JOIN r USING (position)
