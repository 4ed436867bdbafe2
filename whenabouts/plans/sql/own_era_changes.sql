-- What signing each mention by its own era changes.
-- uses: changes_of(centres_of(own_era_years))
SELECT * FROM changes_of_centres_of_own_era_years
