-- The true years of each title.
-- uses: build_truth
SELECT title, truth_years FROM build_truth
