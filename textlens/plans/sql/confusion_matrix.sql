WITH runs AS (SELECT DISTINCT run_name FROM prediction_log),
grid AS (SELECT run_name, l AS label, p AS prediction
         FROM runs, (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p)),
cnt AS (SELECT run_name, label, prediction, count(*) AS n FROM prediction_log
        WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL)
SELECT g.run_name, CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN cnt c USING (run_name, label, prediction)
