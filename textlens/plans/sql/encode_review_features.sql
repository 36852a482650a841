-- Four category indices and four numbers per review with complete numbers, as one vector.
WITH idx AS (
  SELECT col, label, row_number() OVER (PARTITION BY col ORDER BY n DESC, label) - 1 AS i,
         count(*) OVER (PARTITION BY col) AS l
  FROM (SELECT 'category' AS col, product_category AS label, count(*) AS n FROM review_facts
        WHERE product_category IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'region', store_region, count(*) FROM review_facts WHERE store_region IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'device', device, count(*) FROM review_facts WHERE device IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'recommend', recommend, count(*) FROM review_facts WHERE recommend IS NOT NULL GROUP BY 2)),
size AS (SELECT col, max(l) AS l FROM idx GROUP BY col),
e AS (
  SELECT r.record_id,
         CAST(coalesce(c.i, (SELECT l FROM size WHERE col = 'category')) AS DOUBLE) AS product_category_idx,
         CAST(coalesce(g.i, (SELECT l FROM size WHERE col = 'region')) AS DOUBLE) AS store_region_idx,
         CAST(coalesce(d.i, (SELECT l FROM size WHERE col = 'device')) AS DOUBLE) AS device_idx,
         CAST(coalesce(k.i, (SELECT l FROM size WHERE col = 'recommend')) AS DOUBLE) AS recommend_idx,
         r.stars, r.price_eur, r.helpful_votes, r.review_chars
  FROM review_facts r
  LEFT JOIN idx c ON c.col = 'category' AND c.label = r.product_category
  LEFT JOIN idx g ON g.col = 'region' AND g.label = r.store_region
  LEFT JOIN idx d ON d.col = 'device' AND d.label = r.device
  LEFT JOIN idx k ON k.col = 'recommend' AND k.label = r.recommend)
SELECT record_id, product_category_idx, store_region_idx, device_idx, recommend_idx, price_eur,
       [product_category_idx, store_region_idx, device_idx, recommend_idx, CAST(stars AS DOUBLE), price_eur,
        CAST(helpful_votes AS DOUBLE), CAST(review_chars AS DOUBLE)] AS features
FROM e
WHERE stars IS NOT NULL AND price_eur IS NOT NULL AND NOT isnan(price_eur)
  AND helpful_votes IS NOT NULL AND review_chars IS NOT NULL
