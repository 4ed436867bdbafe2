-- Records and titles by day of export and decade.
-- uses: date_exported_records
SELECT exported_at::DATE AS export_day, decade, count(*) AS records, count(DISTINCT title) AS titles
FROM date_exported_records
WHERE status = 'dated' AND exported_at IS NOT NULL
GROUP BY ALL
