-- What knowing all twelve months changes.
-- uses: changes_of(centres_of(years_of(all_month_lines)))
SELECT * FROM changes_of_centres_of_years_of_all_month_lines
