WITH s AS (SELECT DISTINCT submission_id, submitted_at, received_at FROM submissions),
d AS (SELECT CAST(submitted_at AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0 AS delay FROM s)
SELECT day, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_early, CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM d GROUP BY day
