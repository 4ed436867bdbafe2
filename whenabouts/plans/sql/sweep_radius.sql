-- Accuracy by radius.
-- uses: centres_of(years_by_radius)
SELECT radius, count(distance) AS total, count(*) FILTER (distance <= radius) AS correct,
       count(*) FILTER (distance <= 5) AS within_five, correct / nullif(total, 0) AS accuracy
FROM unnest([0, 1, 2, 3, 5, 7, 10, 15, 20]) AS radii(radius)
LEFT JOIN (SELECT id.radius, list_min([abs(y - centre) FOR y IN truth_years]) AS distance
           FROM centres_of_years_by_radius JOIN build_labelled ON id.article_id = article_id) USING (radius)
GROUP BY radius
