WITH subs AS (SELECT DISTINCT submission_id, text FROM submissions),
pieces AS (SELECT submission_id, text,
                  regexp_extract_all(text, '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_]+') AS parts FROM subs),
words AS (SELECT word, count(*) AS df
          FROM (SELECT DISTINCT submission_id, lower(part) AS word FROM (SELECT submission_id, unnest(parts) AS part FROM pieces)
                WHERE regexp_full_match(part, '[A-Za-z]+'))
          GROUP BY word),
known AS (SELECT lower(form) AS word FROM lemma_dict UNION SELECT lower(lemma) FROM lemma_dict
          UNION SELECT lower(trim(word)) FROM word_lists),
typos AS (SELECT a.word AS typo, arg_min(b.word, (-b.df, b.word)) AS correction
          FROM words a JOIN words b ON b.df >= 50 * a.df AND abs(length(a.word) - length(b.word)) <= 1
          WHERE length(a.word) >= 4 AND a.word NOT IN (SELECT word FROM known) AND damerau_levenshtein(a.word, b.word) = 1
          GROUP BY a.word),
fixes AS (SELECT map(list(typo), list(correction)) AS m FROM typos)
SELECT submission_id,
       CASE WHEN text IS NOT NULL THEN array_to_string(list_transform(parts, lambda p:
         CASE WHEN regexp_full_match(p, '[A-Za-z]+') THEN coalesce(m[lower(p)], p) ELSE p END), '') END AS corrected,
       CAST(CASE WHEN text IS NOT NULL THEN len(list_filter(parts, lambda p:
         regexp_full_match(p, '[A-Za-z]+') AND m[lower(p)] IS NOT NULL)) END AS INTEGER) AS n_corrected
FROM pieces, fixes
