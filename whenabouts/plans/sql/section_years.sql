-- The usable signed years of each section.
-- uses: usable_mentions
SELECT {'article_id': article_id, 'section_no': section_no, 'heading': heading} AS id, signed_year, 5 AS radius
FROM (SELECT article_id, line_no, count(opens) OVER so_far AS section_no,
             coalesce(last_value(opens IGNORE NULLS) OVER so_far, '') AS heading
      FROM (SELECT id AS article_id, line_no,
                   CASE WHEN trim(line, ' ') LIKE '=%=' THEN nullif(trim(line, '= '), '') END AS opens
            FROM clean_lines)
      WINDOW so_far AS (PARTITION BY article_id ORDER BY line_no))
JOIN usable_mentions USING (article_id, line_no)
