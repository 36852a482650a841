SELECT label, count(*) AS n FROM training_texts GROUP BY label
