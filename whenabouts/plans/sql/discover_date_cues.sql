-- The words that stand before a number of up to four digits, judged by the true years.
-- uses: clean_lines, build_labelled
SELECT cue, count(*) AS uses, count(DISTINCT id) AS articles, count(truth_years) AS labelled_uses,
       count(*) FILTER (list_min([abs(abs(y) - number::BIGINT) FOR y IN truth_years]) <= 5) AS near_truth,
       near_truth / nullif(labelled_uses, 0) AS near_share
FROM (SELECT id, lower(split_part(found, ' ', 1)) AS cue, split_part(found, ' ', 2) AS number
      FROM (SELECT id, unnest(regexp_extract_all(line, '\pL+\.? [0-9]+')) AS found FROM clean_lines)
      WHERE len(number) <= 4 AND number[1] != '0')
LEFT JOIN build_labelled ON id = article_id
GROUP BY cue
