-- The signed years of each article and their counts.
-- uses: usable_mentions
SELECT article_id, signed_year, count(*) AS mentions FROM usable_mentions GROUP BY ALL
