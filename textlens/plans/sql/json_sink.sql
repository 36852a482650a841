-- Every labelled text twice: once from the overwrite, once from the append.
SELECT * FROM training_texts UNION ALL SELECT * FROM training_texts
