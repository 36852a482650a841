-- Coverage and accuracy of logged predictions per run and training-text source.
WITH src AS (SELECT text_id, any_value(source) AS source FROM training_texts GROUP BY text_id),
j AS (SELECT l.run_name, coalesce(s.source, 'unknown') AS source, l.label, l.prediction
      FROM prediction_log l LEFT JOIN src s USING (text_id) WHERE l.label IS NOT NULL),
g AS (SELECT run_name, source, count(*) AS n, count(prediction) AS n_predicted,
             count(*) FILTER (WHERE prediction = label) AS n_correct FROM j GROUP BY ALL)
SELECT run_name, source, n, n_predicted, n_predicted / n AS coverage,
       CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS accuracy
FROM g
