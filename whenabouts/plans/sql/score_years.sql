-- Each article's score for every year near its mentions, in sixtieths.
-- uses: usable_mentions
SELECT article_id, signed_year + step AS year, sum(60 // (abs(step) + 1))::BIGINT AS score
FROM usable_mentions, range(-5, 6) AS steps(step)
GROUP BY 1, 2
