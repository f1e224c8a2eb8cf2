-- Per occupied 0.3 km cell: addresses up to 2012 and after it; NULL years in neither.
WITH joined AS (
    SELECT year(d.date_created) AS year_added, CAST(p.longitude AS DOUBLE) AS lon, CAST(p.latitude AS DOUBLE) AS lat
    FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid),
proj AS (SELECT row_number() OVER () AS rid, year_added, {PROJECT} FROM joined),
{SEARCH_TAG}
SELECT t.x, t.y,
       count(*) FILTER (WHERE p.year_added <= 2012) AS count_baseline,
       count(*) FILTER (WHERE p.year_added > 2012) AS count_new
FROM tagged t JOIN proj p USING (rid)
WHERE t.level = 0 AND t.x IS NOT NULL
GROUP BY t.x, t.y
