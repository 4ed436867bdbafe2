-- All that each page links to, without anchors.
-- uses: links_of(clean_texts)
SELECT replace(title, ' ', '_') AS source, split_part(target, '#', 1) AS target, count(*) AS link_count
FROM links_of_clean_texts JOIN clean_articles ON id = article_id
WHERE title != ''
GROUP BY 1, 2
