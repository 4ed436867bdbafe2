-- The true years of each title once all triples have arrived.
-- uses: build_truth
SELECT title, truth_years, len(truth_years) AS year_count FROM build_truth
