-- Accuracy under three ways to weigh the years around a mention.
-- uses: usable_mentions, dated_articles, build_truth
WITH kernels AS (SELECT unnest(['centre', 'flat', 'forward']) AS kernel),
tops AS (
    SELECT kernel, article_id, signed_year + step AS y,
           sum(CASE kernel WHEN 'centre' THEN 60 // (abs(step) + 1) WHEN 'flat' THEN 1 ELSE step + 5 END) AS score
    FROM usable_mentions, kernels, range(-5, 6) AS steps(step)
    GROUP BY kernel, article_id, y
    QUALIFY score = max(score) OVER (PARTITION BY kernel, article_id)
),
picks AS (
    SELECT kernel, article_id, (sum(y) - (sum(y) % count(*) + count(*)) % count(*)) // count(*) AS pick
    FROM tops GROUP BY ALL
)
SELECT kernel, count(pick) AS total, count(*) FILTER (list_min([abs(y - pick) FOR y IN truth_years]) <= 5) AS correct,
       correct / nullif(total, 0) AS accuracy, count(*) FILTER (pick != centre) AS moved
FROM kernels
LEFT JOIN (picks JOIN dated_articles USING (article_id) JOIN build_truth USING (title)) USING (kernel)
GROUP BY kernel
