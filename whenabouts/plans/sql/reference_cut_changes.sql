-- What keeping the reference sections changes.
-- uses: changes_of(centres_of(years_of(uncut_lines)))
SELECT * FROM changes_of_centres_of_years_of_uncut_lines
