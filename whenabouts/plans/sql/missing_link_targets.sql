-- Linked names without an article.
-- uses: wiki_pages, page_links
SELECT target, sum(link_count)::BIGINT AS link_count, count(*) AS source_pages,
       quantile_disc(centre, 0.5) AS median_centre
FROM page_links JOIN wiki_pages ON source = page
WHERE target != '' AND NOT contains(target, ':')
  AND target NOT IN (SELECT replace(title, ' ', '_') FROM assemble_articles)
GROUP BY target
