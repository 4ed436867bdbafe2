-- The years of the labelled articles, signed once as BC and once as AD.
-- uses: years_of(clean_lines), build_labelled
SELECT {'article_id': id, 'sign': sign, 'bc': bc_mentions, 'other': other_mentions} AS id, radius,
       sign * year AS signed_year
FROM years_of_clean_lines, unnest([-1, 1]) AS signs(sign)
WHERE id IN (SELECT article_id FROM build_labelled)
