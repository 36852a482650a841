-- Cleaned text, tokens, stop-word-free content, its bigrams and its lemmas per distinct submission.
WITH stop AS (SELECT list(DISTINCT lower(trim(word))) AS ws FROM word_lists WHERE list_name = 'stop' AND lang = 'en'),
lem AS (
  SELECT form, lemma FROM (
    SELECT form, lemma, row_number() OVER (PARTITION BY form ORDER BY rank, lemma) AS rn FROM lemma_dict)
  WHERE rn = 1),
s AS (SELECT DISTINCT submission_id, text FROM submissions),
c AS (SELECT submission_id, regexp_replace(text, '[^A-Za-z ]', '', 'g') AS clean,
             regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens,
             list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: NOT list_contains(ws, x)) AS content
      FROM s, stop),
p AS (SELECT submission_id, i, content[i] AS tok FROM c, unnest(range(1, len(content) + 1)) AS r(i)),
l AS (SELECT p.submission_id, list(coalesce(lem.lemma, p.tok) ORDER BY p.i) AS lemmas
      FROM p LEFT JOIN lem ON lem.form = p.tok GROUP BY p.submission_id)
SELECT c.submission_id, c.clean, c.tokens, c.content,
       CASE WHEN c.content IS NULL THEN NULL
            ELSE list_transform(range(1, greatest(len(c.content), 1)), lambda i: c.content[i] || ' ' || c.content[i + 1])
       END AS bigrams,
       CASE WHEN c.content IS NULL THEN NULL ELSE coalesce(l.lemmas, []) END AS lemmas
FROM c LEFT JOIN l USING (submission_id)
