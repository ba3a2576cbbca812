"""Reference SQL of the filter audit, which plays the orders through document by document."""

#: Counts per source, filter order and step, over ``documents`` and ``labels``.
FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), failures AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM words
), marked AS (
  SELECT f.*, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM failures f LEFT JOIN labels USING (doc_id)
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
  SELECT filter_order, step, substr(filter_order, step, 1) AS letter, substr(filter_order, 1, step - 1) AS earlier
  FROM orders, range(1, 6) AS r(step)
), played AS (
  SELECT part, filter_order, step::INT AS step, letter, good, toxic, failed,
         contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS gone
  FROM marked, steps
), counted AS (
  SELECT part, filter_order, step, letter,
         count(*) FILTER (NOT fails AND NOT gone) AS kept,
         count(*) FILTER (fails AND NOT gone) AS removed,
         count(*) FILTER (fails AND gone) AS redundant,
         count(*) FILTER (failed = letter) AS unique_fails,
         count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
         count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
  FROM played GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley FROM counted
"""
