-- The true years that reach each page, under its own name or through redirects.
-- uses: resolve_redirects, parsed_triples
SELECT page, list(year ORDER BY year) AS truth_years, count(*) FILTER (title = page) AS own_count,
       count(*) FILTER (title != page) AS redirected_count, bool_or(abs(year - centre) <= 5) AS hit
FROM (SELECT page AS title, page, centre FROM wiki_pages
      UNION ALL SELECT redirect, final_page, centre FROM resolve_redirects WHERE status = 'resolved')
JOIN parsed_triples USING (title)
WHERE outcome = 'kept'
GROUP BY page
