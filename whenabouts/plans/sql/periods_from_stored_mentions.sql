-- Periods at BC ratios of 20 and 50 percent.
-- uses: centres_of(years_at_two_ratios)
SELECT id.ratio_pct, article_id, title, id.era, centre - 5 AS period_start, centre + 5 AS period_end
FROM centres_of_years_at_two_ratios JOIN clean_articles ON id.article_id = article_id
