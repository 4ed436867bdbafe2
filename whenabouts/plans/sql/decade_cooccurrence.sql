-- The pairs of decades that articles mention together.
-- uses: usable_mentions
WITH decades AS (
    SELECT *, count(*) OVER (PARTITION BY decade) AS total
    FROM (SELECT DISTINCT article_id, signed_year - (signed_year % 10 + 10) % 10 AS decade FROM usable_mentions)
)
SELECT a.decade AS decade_a, b.decade AS decade_b, count(*) AS articles,
       articles / (a.total + b.total - articles) AS jaccard
FROM decades a JOIN decades b ON a.article_id = b.article_id AND a.decade < b.decade
GROUP BY a.decade, b.decade, a.total, b.total
