-- Product categories indexed by falling row count, ties by value; null gets the label count.
WITH c AS (SELECT product_category AS label, count(*) AS n FROM review_facts
           WHERE product_category IS NOT NULL GROUP BY 1),
l AS (SELECT label, row_number() OVER (ORDER BY n DESC, label) - 1 AS idx FROM c)
SELECT r.record_id, r.product_category,
       CAST(coalesce(l.idx, (SELECT count(*) FROM c)) AS DOUBLE) AS category_idx
FROM review_facts r LEFT JOIN l ON l.label = r.product_category
