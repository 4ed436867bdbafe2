-- Up to three periods per article that do not overlap.
-- uses: score_years
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, year) AS place FROM score_years
),
after_one AS (FROM ranked QUALIFY abs(year - arg_min(year, place) OVER (PARTITION BY article_id)) > 10),
after_two AS (FROM after_one QUALIFY abs(year - arg_min(year, place) OVER (PARTITION BY article_id)) > 10)
SELECT article_id, period_no, arg_min(year, place) - 5 AS period_start, arg_min(year, place) + 5 AS period_end,
       max(score) AS score
FROM (SELECT *, 1 AS period_no FROM ranked UNION ALL SELECT *, 2 FROM after_one UNION ALL SELECT *, 3 FROM after_two)
GROUP BY ALL
