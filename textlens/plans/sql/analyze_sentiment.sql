-- Every submission row scored with the trained model (weights summed as decimals).
WITH lem AS (
  SELECT form, lemma FROM (
    SELECT form, lemma, row_number() OVER (PARTITION BY form ORDER BY rank, lemma) AS rn FROM lemma_dict)
  WHERE rn = 1),
docs AS (
  SELECT text_id, any_value(text) AS text, any_value(label) AS label FROM training_texts
  WHERE text IS NOT NULL AND label IN ('POS', 'NEG') GROUP BY text_id),
toks AS (
  SELECT text_id, label, regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t FROM docs),
pos AS (SELECT text_id, label, i, t[i] AS tok FROM toks, unnest(range(1, len(t) + 1)) AS r(i)),
lemmed AS (SELECT p.text_id, p.label, p.i, coalesce(l.lemma, p.tok) AS w FROM pos p LEFT JOIN lem l ON l.form = p.tok),
negs AS (
  SELECT *, coalesce(sum(CASE WHEN w IN ('no', 'not', 'never', 'cannot', 'dont', 'doesnt', 'didnt', 'isnt',
      'wasnt', 'arent', 'werent', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt', 'aint')
      THEN 1 ELSE 0 END) OVER (PARTITION BY text_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM lemmed),
marked AS (SELECT text_id, label, i, CASE WHEN nb % 2 = 1 THEN 'not_' || w ELSE w END AS m FROM negs),
grams AS (
  SELECT text_id, label, m AS g1,
         m || ' ' || lead(m, 1) OVER (PARTITION BY text_id ORDER BY i) AS g2,
         m || ' ' || lead(m, 1) OVER (PARTITION BY text_id ORDER BY i) || ' ' || lead(m, 2) OVER (PARTITION BY text_id ORDER BY i) AS g3
  FROM marked),
feats AS (
  SELECT DISTINCT text_id, label, f AS feature FROM (
    SELECT text_id, label, g1 AS f FROM grams UNION ALL SELECT text_id, label, g2 FROM grams
    UNION ALL SELECT text_id, label, g3 FROM grams) WHERE f IS NOT NULL),
counts AS (
  SELECT feature, count(*) FILTER (WHERE label = 'POS') AS pos, count(*) FILTER (WHERE label = 'NEG') AS neg
  FROM feats GROUP BY feature),
kept AS (SELECT * FROM counts WHERE pos + neg >= 2),
tot AS (SELECT sum(pos) AS tp, sum(neg) AS tn, count(*) AS v FROM kept),
model AS (SELECT feature, CAST(round(ln((pos + 1) / (tp + v)) - ln((neg + 1) / (tn + v)), 9) AS DECIMAL(18, 9)) AS w FROM kept, tot),
subs AS (SELECT DISTINCT submission_id, text FROM submissions),
s_toks AS (SELECT submission_id, regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z ]', '', 'g')), '[a-z]+') AS t FROM subs),
s_pos AS (SELECT submission_id, i, t[i] AS tok FROM s_toks, unnest(range(1, len(t) + 1)) AS r(i)),
s_lem AS (SELECT p.submission_id, p.i, coalesce(l.lemma, p.tok) AS w FROM s_pos p LEFT JOIN lem l ON l.form = p.tok),
s_negs AS (
  SELECT *, coalesce(sum(CASE WHEN w IN ('no', 'not', 'never', 'cannot', 'dont', 'doesnt', 'didnt', 'isnt',
      'wasnt', 'arent', 'werent', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt', 'aint') THEN 1 ELSE 0 END)
      OVER (PARTITION BY submission_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM s_lem),
s_marked AS (SELECT submission_id, i, CASE WHEN nb % 2 = 1 THEN 'not_' || w ELSE w END AS m FROM s_negs),
s_grams AS (
  SELECT submission_id, m AS g1,
         m || ' ' || lead(m, 1) OVER (PARTITION BY submission_id ORDER BY i) AS g2,
         m || ' ' || lead(m, 1) OVER (PARTITION BY submission_id ORDER BY i) || ' ' || lead(m, 2) OVER (PARTITION BY submission_id ORDER BY i) AS g3
  FROM s_marked),
s_feats AS (
  SELECT DISTINCT submission_id, f AS feature FROM (
    SELECT submission_id, g1 AS f FROM s_grams UNION ALL SELECT submission_id, g2 FROM s_grams
    UNION ALL SELECT submission_id, g3 FROM s_grams) WHERE f IS NOT NULL),
scores AS (SELECT f.submission_id, sum(m.w) AS s FROM s_feats f JOIN model m USING (feature) GROUP BY f.submission_id)
SELECT r.submission_id, r.user_handle, r.submitted_at, r.lang, r.text,
       CASE WHEN r.text IS NULL THEN NULL ELSE CAST(coalesce(s.s, 0) AS DOUBLE) END AS score,
       CASE WHEN r.text IS NULL THEN NULL WHEN coalesce(s.s, 0) > 0 THEN 'positive'
            WHEN coalesce(s.s, 0) < 0 THEN 'negative' ELSE 'na' END AS sentiment
FROM submissions r LEFT JOIN scores s USING (submission_id)
