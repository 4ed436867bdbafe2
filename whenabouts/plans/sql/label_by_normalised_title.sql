-- Labels matched after decoding percent escapes and turning spaces into underscores.
-- uses: dated_articles, build_truth
SELECT article_id, a.title, truth_years, a.title IN (SELECT t.title FROM build_truth t) AS in_exact_join,
       list_min([abs(y - centre) FOR y IN truth_years]) <= 5 AS hit
FROM clean_articles a
JOIN (SELECT replace(CASE WHEN regexp_full_match(title, '([^%]|%[0-9A-Fa-f]{2})*')
                          THEN coalesce(try(url_decode(title)), title) ELSE title END, ' ', '_') AS name,
             list(year ORDER BY year) AS truth_years
      FROM parsed_triples WHERE outcome = 'kept' GROUP BY name) ON name = replace(a.title, ' ', '_')
LEFT JOIN dated_articles USING (article_id)
