-- The mentions in the given lines, with the era voted at 20 percent and the year signed by it.
-- uses: mentions_of({input})
SELECT *, CASE WHEN era = 'BC' THEN -year ELSE year END AS signed_year, 5 AS radius
FROM (SELECT *, CASE WHEN bc_mentions > 0 AND bc_mentions * 5 >= other_mentions THEN 'BC' ELSE 'AD' END AS era
      FROM (SELECT *, count(*) FILTER (pattern_no = 1) OVER (PARTITION BY id) AS bc_mentions,
                      count(*) FILTER (pattern_no > 1) OVER (PARTITION BY id) AS other_mentions
            FROM mentions_of_{input}))
