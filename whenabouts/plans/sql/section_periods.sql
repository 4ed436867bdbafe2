-- The period of each dated section.
-- uses: centres_of(section_years)
SELECT id.article_id, id.section_no::INT AS section_no, nullif(id.heading, '') AS heading, usable_mentions,
       centre - 5 AS period_start, centre + 5 AS period_end
FROM centres_of_section_years
JOIN (SELECT id, count(*) AS usable_mentions FROM section_years GROUP BY id) USING (id)
