-- Centres passed back along the links to pages that have none.
-- uses: wiki_pages, link_edges
WITH RECURSIVE dated(page, centre, round_no) USING KEY (page) AS (
    SELECT page, centre, 0 FROM wiki_pages WHERE centre IS NOT NULL
    UNION ALL
    SELECT source, quantile_disc(centre, 0.5), max(round_no) + 1
    FROM dated JOIN link_edges ON target = page
    WHERE source NOT IN (SELECT page FROM recurring.dated)
    GROUP BY source
)
SELECT page, dated.centre, round_no FROM wiki_pages LEFT JOIN dated USING (page)
