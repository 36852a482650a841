-- One-hot arrays of category, region and device, each indexed by falling frequency, ties by value.
WITH idx AS (
  SELECT col, label, row_number() OVER (PARTITION BY col ORDER BY n DESC, label) - 1 AS i,
         count(*) OVER (PARTITION BY col) AS l
  FROM (SELECT 'category' AS col, product_category AS label, count(*) AS n FROM review_facts
        WHERE product_category IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'region', store_region, count(*) FROM review_facts WHERE store_region IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'device', device, count(*) FROM review_facts WHERE device IS NOT NULL GROUP BY 2)),
size AS (SELECT col, max(l) AS l FROM idx GROUP BY col)
SELECT r.record_id,
       list_transform(range(0, (SELECT l FROM size WHERE col = 'category')),
                      lambda k: CASE WHEN k = c.i THEN 1.0 ELSE 0.0 END) AS category_onehot,
       list_transform(range(0, (SELECT l FROM size WHERE col = 'region')),
                      lambda k: CASE WHEN k = g.i THEN 1.0 ELSE 0.0 END) AS region_onehot,
       list_transform(range(0, (SELECT l FROM size WHERE col = 'device')),
                      lambda k: CASE WHEN k = d.i THEN 1.0 ELSE 0.0 END) AS device_onehot
FROM review_facts r
LEFT JOIN idx c ON c.col = 'category' AND c.label = r.product_category
LEFT JOIN idx g ON g.col = 'region' AND g.label = r.store_region
LEFT JOIN idx d ON d.col = 'device' AND d.label = r.device
