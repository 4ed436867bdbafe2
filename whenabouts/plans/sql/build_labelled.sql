-- The clean articles whose title has true years.
-- uses: clean_articles, build_truth
SELECT article_id, shard, title, lines, truth_years FROM clean_articles JOIN build_truth USING (title)
