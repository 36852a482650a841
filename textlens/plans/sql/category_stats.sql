WITH total AS (SELECT count(*) AS t FROM review_facts),
v AS (
  SELECT 'product_category' AS column_name, product_category AS value FROM review_facts
  UNION ALL SELECT 'store_region', store_region FROM review_facts
  UNION ALL SELECT 'device', device FROM review_facts
  UNION ALL SELECT 'recommend', recommend FROM review_facts
  UNION ALL SELECT 'verified', CASE WHEN verified THEN 'true' WHEN NOT verified THEN 'false' END FROM review_facts
)
SELECT column_name, value, count(*) AS n, count(*) / any_value(t) AS share
FROM v, total GROUP BY column_name, value
