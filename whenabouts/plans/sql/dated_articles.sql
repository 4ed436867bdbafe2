-- The clean articles that get a period, with its centre, decade and century.
-- uses: centres_of(years_of(clean_lines))
SELECT article_id, shard, title, centre,
       centre - (centre % 10 + 10) % 10 AS decade,
       centre - (centre % 100 + 100) % 100 AS century
FROM centres_of_years_of_clean_lines JOIN clean_articles ON id = article_id
