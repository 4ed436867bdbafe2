-- What the switched-off patterns find in the text that the others leave.
-- uses: dated_articles, build_labelled
WITH candidates(candidate, pattern) AS (
    VALUES ('range', '[1-9][0-9]{0,3}-[1-9][0-9]{0,3}'),
           ('by', '[^0-9] [bB]y [1-9][0-9]{0,3}'),
           ('of', ' of [1-9][0-9]{0,3}'),
           ('born', 'b\. [1-9][0-9]{0,3}'),
           ('circa', 'c\. [1-9][0-9]{0,3}'),
           ('died', 'd\. [1-9][0-9]{0,3}'),
           ('after', '[aA]fter [1-9][0-9]{0,3}'),
           ('before', '[bB]efore [1-9][0-9]{0,3}'),
           ('bare', ' 1[0-9]{3}|20[0-2][0-9] ')
),
found AS (
    SELECT candidate, id AS article_id,
           regexp_extract(unnest(regexp_extract_all(rest, pattern)), '[0-9]+')::BIGINT AS year
    FROM turns_of_clean_lines, candidates
    WHERE pattern_no = 11
)
SELECT candidate, count(year) AS matches, count(DISTINCT article_id) AS articles,
       count(DISTINCT article_id) FILTER (centre IS NULL) AS newly_dated, count(truth_years) AS labelled_matches,
       count(*) FILTER (list_min([abs(abs(y) - year) FOR y IN truth_years]) <= 5) AS near_truth
FROM candidates
LEFT JOIN found USING (candidate)
LEFT JOIN dated_articles USING (article_id)
LEFT JOIN build_labelled USING (article_id)
GROUP BY candidate
