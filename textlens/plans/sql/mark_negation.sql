-- Tokens of letters and apostrophes, prefixed with not_ after an odd number of negators in their clause.
WITH s AS (SELECT DISTINCT submission_id, text FROM submissions),
c AS (SELECT submission_id, text,
             list_transform(string_split_regex(lower(text), '[.,;:!?\r\n]'),
                            lambda x: regexp_extract_all(x, '[a-z'']+')) AS clauses
      FROM s)
SELECT submission_id,
       CASE WHEN text IS NULL THEN NULL ELSE
         flatten(list_transform(clauses, lambda t: list_transform(range(1, len(t) + 1), lambda i:
           CASE WHEN len(list_filter(t[1:i - 1], lambda w: w IN (
               'no', 'not', 'never', 'cannot', 'dont', 'doesnt', 'didnt', 'isnt', 'wasnt', 'arent',
               'werent', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt', 'aint',
               'don''t', 'doesn''t', 'didn''t', 'isn''t', 'wasn''t', 'aren''t', 'weren''t', 'can''t',
               'couldn''t', 'won''t', 'wouldn''t', 'shouldn''t', 'hasn''t', 'haven''t', 'hadn''t', 'ain''t'))) % 2 = 1
                THEN 'not_' || t[i] ELSE t[i] END)))
       END AS marked
FROM c
