-- The history after evaluations at 20, 50 and 20 percent.
-- uses: sweep_bc_ratio
SELECT * EXCLUDE (is_best)
FROM (VALUES (20, 1), (50, 1), (20, 2)) AS runs(ratio_pct, entry_no) JOIN sweep_bc_ratio USING (ratio_pct)
