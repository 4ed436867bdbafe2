-- Every page with its centre and degrees.
-- uses: wiki_pages, link_edges
SELECT *, (SELECT count(*) FROM link_edges WHERE source = page) AS out_degree,
          (SELECT count(*) FROM link_edges WHERE target = page) AS in_degree
FROM wiki_pages
