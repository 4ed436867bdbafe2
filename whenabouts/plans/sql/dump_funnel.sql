-- What becomes of each shard's lines and articles.
-- uses: dated_articles
SELECT l.shard, count(*) AS line_count, count(*) - count(l.article_id) AS preamble_lines,
       count(a.article_id) AS articles, count(heading_no) AS cut_articles, count(*) FILTER (is_redirect) AS redirects,
       count(*) FILTER (NOT is_redirect AND centre IS NULL) AS undated, count(centre) AS dated
FROM ordered_lines l
LEFT JOIN cut_articles a ON a.article_id = line_id
LEFT JOIN dated_articles d ON d.article_id = line_id
GROUP BY l.shard
