SELECT DISTINCT text_id, label,
       CASE WHEN label = 'POS' THEN 'positive' WHEN label = 'NEG' THEN 'negative' END AS polarity
FROM training_texts
