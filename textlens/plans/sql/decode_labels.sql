SELECT eval_id,
       CASE prediction WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS predicted_label,
       CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS true_label
FROM prediction_log
