SELECT fit_id, fitted,
       CASE WHEN label = 0 THEN NULL ELSE (label - fitted) / sqrt(abs(label)) END AS scaled,
       CASE WHEN label = 0 THEN NULL ELSE sqrt(abs((label - fitted) / sqrt(abs(label)))) END AS root_scaled
FROM regression_fits
