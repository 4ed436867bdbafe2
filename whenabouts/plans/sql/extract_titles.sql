-- The title of every article.
-- uses: assemble_articles
SELECT article_id, title FROM assemble_articles
