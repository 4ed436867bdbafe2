-- Whether each title has a true BC year.
-- uses: build_truth
SELECT title, list_min(truth_years) < 0 AS is_bc FROM build_truth
