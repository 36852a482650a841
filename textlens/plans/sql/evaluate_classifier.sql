WITH u AS (SELECT run_name, label, prediction FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL),
c AS (
  SELECT run_name, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS ok,
         count(*) FILTER (WHERE label = 0) AS t0, count(*) FILTER (WHERE prediction = 0) AS p0,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
         count(*) FILTER (WHERE label = 1) AS t1, count(*) FILTER (WHERE prediction = 1) AS p1,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1
  FROM u GROUP BY run_name),
m AS (
  SELECT run_name, n, ok, t0, t1,
         CASE WHEN p0 = 0 THEN 0.0 ELSE tp0 / p0 END AS pr0, CASE WHEN t0 = 0 THEN 0.0 ELSE tp0 / t0 END AS re0,
         CASE WHEN p1 = 0 THEN 0.0 ELSE tp1 / p1 END AS pr1, CASE WHEN t1 = 0 THEN 0.0 ELSE tp1 / t1 END AS re1
  FROM c),
f AS (SELECT *, CASE WHEN pr0 + re0 = 0 THEN 0.0 ELSE 2 * pr0 * re0 / (pr0 + re0) END AS f0,
                CASE WHEN pr1 + re1 = 0 THEN 0.0 ELSE 2 * pr1 * re1 / (pr1 + re1) END AS f1 FROM m)
SELECT run_name, '0' AS class, pr0 AS precision, re0 AS recall, f0 AS f1, t0 AS support FROM f
UNION ALL SELECT run_name, '1', pr1, re1, f1, t1 FROM f
UNION ALL SELECT run_name, 'accuracy', ok / n, ok / n, ok / n, n FROM f
UNION ALL SELECT run_name, 'macro avg', (pr0 + pr1) / 2, (re0 + re1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_name, 'weighted avg',
       CASE WHEN t0 + t1 = 0 THEN 0.0 ELSE (pr0 * t0 + pr1 * t1) / (t0 + t1) END,
       CASE WHEN t0 + t1 = 0 THEN 0.0 ELSE (re0 * t0 + re1 * t1) / (t0 + t1) END,
       CASE WHEN t0 + t1 = 0 THEN 0.0 ELSE (f0 * t0 + f1 * t1) / (t0 + t1) END, n FROM f
