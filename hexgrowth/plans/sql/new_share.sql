-- New-address share of every occupied 0.3 km cell; NULL when no point is dated.
WITH joined AS (
    SELECT year(d.date_created) AS year_added, CAST(p.longitude AS DOUBLE) AS lon, CAST(p.latitude AS DOUBLE) AS lat
    FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid),
proj AS (SELECT row_number() OVER () AS rid, year_added, {PROJECT} FROM joined),
{SEARCH_TAG},
counts AS (
    SELECT t.x, t.y,
           count(*) FILTER (WHERE p.year_added <= 2012) AS b,
           count(*) FILTER (WHERE p.year_added > 2012) AS n
    FROM tagged t JOIN proj p USING (rid)
    WHERE t.level = 0 AND t.x IS NOT NULL
    GROUP BY t.x, t.y)
SELECT x, y, b AS count_baseline, n AS count_new,
       CASE WHEN b + n > 0 THEN CAST(round_even(CAST(n AS DOUBLE) / CAST(b + n AS DOUBLE) * 100.0, 0) AS BIGINT) END
           AS percent
FROM counts
