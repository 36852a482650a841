-- Toxicity as stand-in polarity: unigram Naive Bayes without lemmas, every document scored.
WITH docs AS (
  SELECT d.doc_id, d.text, CASE l.toxic WHEN 1 THEN 'NEG' WHEN 0 THEN 'POS' END AS label
  FROM documents d JOIN labels l USING (doc_id) WHERE d.text IS NOT NULL AND l.toxic IN (0, 1)),
toks AS (SELECT doc_id, label, regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t FROM docs),
pos AS (SELECT doc_id, label, i, t[i] AS w FROM toks, unnest(range(1, len(t) + 1)) AS r(i)),
negs AS (
  SELECT *, coalesce(sum(CASE WHEN w IN ('no', 'not', 'never', 'cannot', 'dont', 'doesnt', 'didnt', 'isnt',
      'wasnt', 'arent', 'werent', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt', 'aint')
      THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM pos),
feats AS (SELECT DISTINCT doc_id, label, CASE WHEN nb % 2 = 1 THEN 'not_' || w ELSE w END AS feature FROM negs),
counts AS (
  SELECT feature, count(*) FILTER (WHERE label = 'POS') AS pos, count(*) FILTER (WHERE label = 'NEG') AS neg
  FROM feats GROUP BY feature),
kept AS (SELECT * FROM counts WHERE pos + neg >= 2),
tot AS (SELECT sum(pos) AS tp, sum(neg) AS tn, count(*) AS v FROM kept),
model AS (SELECT feature, CAST(round(ln((pos + 1) / (tp + v)) - ln((neg + 1) / (tn + v)), 9) AS DECIMAL(18, 9)) AS w FROM kept, tot),
all_toks AS (SELECT doc_id, regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t FROM documents),
all_pos AS (SELECT doc_id, i, t[i] AS w FROM all_toks, unnest(range(1, len(t) + 1)) AS r(i)),
all_negs AS (
  SELECT *, coalesce(sum(CASE WHEN w IN ('no', 'not', 'never', 'cannot', 'dont', 'doesnt', 'didnt', 'isnt',
      'wasnt', 'arent', 'werent', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt', 'aint')
      THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM all_pos),
doc_feats AS (SELECT DISTINCT doc_id, CASE WHEN nb % 2 = 1 THEN 'not_' || w ELSE w END AS feature FROM all_negs),
scores AS (SELECT f.doc_id, sum(m.w) AS s FROM doc_feats f JOIN model m USING (feature) GROUP BY f.doc_id)
SELECT d.doc_id, d.lang, d.source,
       CASE WHEN d.text IS NULL THEN NULL WHEN coalesce(s.s, 0) > 0 THEN 'positive'
            WHEN coalesce(s.s, 0) < 0 THEN 'negative' ELSE 'na' END AS sentiment,
       CASE WHEN d.text IS NULL THEN NULL ELSE CAST(coalesce(s.s, 0) AS DOUBLE) END AS score
FROM documents d LEFT JOIN scores s USING (doc_id)
