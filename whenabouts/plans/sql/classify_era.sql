-- The era vote of each article with a mention.
-- uses: years_of(clean_lines)
SELECT DISTINCT article_id, title, bc_mentions, other_mentions, era
FROM years_of_clean_lines JOIN clean_articles ON id = article_id
