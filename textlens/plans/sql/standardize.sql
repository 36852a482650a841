WITH ok AS (SELECT price_eur AS v FROM review_facts WHERE price_eur IS NOT NULL AND NOT isnan(price_eur)),
m AS (SELECT avg(v) AS mean, stddev_samp(v) AS sd, count(*) AS n FROM ok)
SELECT record_id,
       CASE WHEN price_eur IS NULL OR isnan(price_eur) OR m.n < 2 OR m.sd = 0 THEN NULL
            ELSE (price_eur - m.mean) / m.sd END AS z
FROM review_facts, m
