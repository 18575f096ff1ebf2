-- Every order of the five standard filters, applied to each language one document at a time.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), steps
)
SELECT part, filter_order, step,
       sum(if(NOT gone AND NOT fails_here, n, 0))::BIGINT AS kept,
       sum(if(NOT gone AND fails_here, n, 0))::BIGINT AS removed,
       sum(if(gone AND fails_here, n, 0))::BIGINT AS redundant,
       sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(NOT gone AND fails_here AND good, n, 0))::BIGINT AS good_lost,
       sum(if(NOT gone AND fails_here AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
