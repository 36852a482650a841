-- Review stars, price, votes, length and verified flag as one vector; rows with a missing value skipped.
SELECT record_id,
       [CAST(stars AS DOUBLE), price_eur, CAST(helpful_votes AS DOUBLE), CAST(review_chars AS DOUBLE),
        CASE WHEN verified THEN 1.0 ELSE 0.0 END] AS features
FROM review_facts
WHERE stars IS NOT NULL AND price_eur IS NOT NULL AND NOT isnan(price_eur)
  AND helpful_votes IS NOT NULL AND review_chars IS NOT NULL AND verified IS NOT NULL
