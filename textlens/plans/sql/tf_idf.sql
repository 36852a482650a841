-- IDF-weighted counts of the 500 most frequent content terms (idf 0 below 5 documents).
WITH stop AS (SELECT DISTINCT lower(trim(word)) AS w FROM word_lists WHERE list_name = 'stop' AND lang = 'en'),
s AS (SELECT DISTINCT submission_id, text FROM submissions WHERE text IS NOT NULL),
nd AS (SELECT count(*) AS n FROM s),
t AS (SELECT submission_id, term FROM
        (SELECT submission_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM s)
      WHERE term NOT IN (SELECT w FROM stop)),
tf AS (SELECT submission_id, term, count(*) AS tf FROM t GROUP BY ALL),
st AS (SELECT term, sum(tf) AS n, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, df FROM st ORDER BY n DESC, term LIMIT 500)
SELECT tf.submission_id, tf.term, CAST(tf.tf AS DOUBLE) AS tf,
       tf.tf * CASE WHEN v.df < 5 THEN 0.0 ELSE ln((nd.n + 1.0) / (v.df + 1.0)) END AS tfidf
FROM tf JOIN v USING (term), nd
