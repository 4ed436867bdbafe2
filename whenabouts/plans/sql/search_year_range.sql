-- The articles that mention each searched range of years.
-- uses: build_year_index
SELECT from_year, to_year, article_id, title, count(*) AS years, sum(mentions)::BIGINT AS mentions,
       min(first_line_no) AS first_line_no, bool_or(in_period) AS in_period
FROM (SELECT DISTINCT from_year, to_year FROM year_searches)
JOIN build_year_index ON coalesce(year >= from_year, true) AND coalesce(year <= to_year, true)
GROUP BY from_year, to_year, article_id, title
