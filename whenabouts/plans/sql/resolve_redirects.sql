-- Redirect chains, walked one link at a time.
-- uses: wiki_pages, links_of(redirect_lines)
WITH RECURSIVE arrows AS (
    SELECT r.id AS name, split_part(target, '#', 1) AS target
    FROM redirect_lines r LEFT JOIN links_of_redirect_lines l ON l.id = r.id AND link_no = 1
),
walks AS (
    SELECT name AS redirect, [name] AS seen, target FROM arrows
    UNION ALL
    SELECT redirect, list_append(seen, name), arrows.target
    FROM walks JOIN arrows ON walks.target = name
    WHERE NOT list_contains(seen, name)
)
SELECT redirect,
       CASE WHEN page IS NOT NULL THEN 'resolved' WHEN list_contains(seen, target) THEN 'cycle'
            ELSE 'broken' END AS status,
       page AS final_page, CASE WHEN page IS NOT NULL THEN len(seen)::INT END AS hops, centre
FROM (FROM walks QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY redirect))
LEFT JOIN wiki_pages ON target = page
