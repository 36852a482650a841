SELECT p.eval_id, p.text_id, p.run_name, p.prediction, t.text, t.label
FROM prediction_log p JOIN training_texts t ON p.text_id = t.text_id
