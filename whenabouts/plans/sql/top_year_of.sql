-- The most frequent bare year in rows of (id, text). The first to reach its count wins.
-- uses: year_tokens_of({input})
SELECT id, year AS top_year, count(*) AS top_year_count
FROM year_tokens_of_{input}
GROUP BY id, year
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, max(token_no)) = 1
