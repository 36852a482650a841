WITH v AS (
  SELECT 'stars' AS feature, CAST(stars AS DOUBLE) AS x FROM review_facts
  UNION ALL SELECT 'price_eur', price_eur FROM review_facts
  UNION ALL SELECT 'helpful_votes', CAST(helpful_votes AS DOUBLE) FROM review_facts
  UNION ALL SELECT 'review_chars', CAST(review_chars AS DOUBLE) FROM review_facts
),
ok AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
s AS (SELECT feature, count(*) AS c, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
      FROM ok GROUP BY feature)
SELECT feature, 'count' AS stat, CAST(c AS DOUBLE) AS value FROM s
UNION ALL SELECT feature, 'mean', round_even(mean, 4) FROM s
UNION ALL SELECT feature, 'stddev', CASE WHEN c >= 2 THEN round_even(sd, 4) END FROM s
UNION ALL SELECT feature, 'min', round_even(mn, 4) FROM s
UNION ALL SELECT feature, 'max', round_even(mx, 4) FROM s
