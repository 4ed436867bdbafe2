-- The links between two different pages.
-- uses: page_links
SELECT * FROM page_links
WHERE target != source AND target IN (SELECT replace(title, ' ', '_') FROM clean_articles WHERE title != '')
