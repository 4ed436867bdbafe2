-- True era against voted era.
-- uses: computed_vs_truth, classify_era
SELECT truth_era, voted_era, count(hit) AS articles, count(*) FILTER (hit) AS correct,
       count(*) FILTER (NOT hit AND mirror_hit) AS mirrored,
       articles / nullif(sum(articles) OVER (PARTITION BY truth_era), 0) AS share
FROM (VALUES ('AD', 'AD'), ('AD', 'BC'), ('BC', 'AD'), ('BC', 'BC')) AS cells(truth_era, voted_era)
LEFT JOIN (SELECT CASE WHEN is_bc THEN 'BC' ELSE 'AD' END AS truth_era, era AS voted_era, hit,
                  list_min([abs(y + period_start + 5) FOR y IN truth_years]) <= 5 AS mirror_hit
           FROM computed_vs_truth JOIN classify_era USING (article_id, title) JOIN build_truth USING (title))
     USING (truth_era, voted_era)
GROUP BY truth_era, voted_era
