-- Baseline (year <= 2012) and current counts of every occupied cell at every level.
WITH joined AS (
    SELECT year(d.date_created) AS year_added, CAST(p.longitude AS DOUBLE) AS lon, CAST(p.latitude AS DOUBLE) AS lat
    FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid),
proj AS (SELECT row_number() OVER () AS rid, year_added, {PROJECT} FROM joined),
{SEARCH_TAG}
SELECT t.level, t.x, t.y,
       count(*) FILTER (WHERE p.year_added <= 2012) AS count_baseline, count(*) AS count_current
FROM tagged t JOIN proj p USING (rid)
WHERE t.x IS NOT NULL
GROUP BY t.level, t.x, t.y
