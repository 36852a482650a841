-- Cleaned text with document, token and lemma annotations (offsets from 0, inclusive ends).
WITH lem AS (
  SELECT form, lemma FROM (
    SELECT form, lemma, row_number() OVER (PARTITION BY form ORDER BY rank, lemma) AS rn FROM lemma_dict)
  WHERE rn = 1),
s AS (SELECT DISTINCT submission_id, regexp_replace(text, '[^A-Za-z ]', '', 'g') AS cleaned FROM submissions),
pieces AS (
  SELECT submission_id, unnest(string_split(cleaned, ' ')) AS piece,
         unnest(range(1, len(string_split(cleaned, ' ')) + 1)) AS pos
  FROM s WHERE cleaned IS NOT NULL),
spans AS (
  SELECT submission_id, pos, piece,
         coalesce(sum(length(piece) + 1) OVER (PARTITION BY submission_id ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM pieces),
toks AS (
  SELECT t.submission_id,
         list({'begin': CAST(t.b AS INTEGER), 'end': CAST(t.b + length(t.piece) - 1 AS INTEGER), 'result': t.piece}
              ORDER BY t.pos) AS tokens,
         list({'begin': CAST(t.b AS INTEGER), 'end': CAST(t.b + length(t.piece) - 1 AS INTEGER),
               'result': coalesce(l.lemma, lower(t.piece))} ORDER BY t.pos) AS lemmas
  FROM spans t LEFT JOIN lem l ON l.form = lower(t.piece)
  WHERE t.piece <> '' GROUP BY t.submission_id)
SELECT s.submission_id, s.cleaned,
       CASE WHEN s.cleaned IS NULL THEN NULL
            ELSE {'begin': 0, 'end': CAST(length(s.cleaned) - 1 AS INTEGER), 'result': s.cleaned} END AS document,
       CASE WHEN s.cleaned IS NULL THEN NULL ELSE coalesce(t.tokens, []) END AS tokens,
       CASE WHEN s.cleaned IS NULL THEN NULL ELSE coalesce(t.lemmas, []) END AS lemmas
FROM s LEFT JOIN toks t USING (submission_id)
