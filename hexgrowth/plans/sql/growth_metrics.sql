-- Difference and percent of every occupied cell at every level.
WITH joined AS (
    SELECT year(d.date_created) AS year_added, CAST(p.longitude AS DOUBLE) AS lon, CAST(p.latitude AS DOUBLE) AS lat
    FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid),
proj AS (SELECT row_number() OVER () AS rid, year_added, {PROJECT} FROM joined),
{SEARCH_TAG},
counts AS (
    SELECT t.level, t.x, t.y,
           count(*) FILTER (WHERE p.year_added <= 2012) AS b, count(*) AS c
    FROM tagged t JOIN proj p USING (rid)
    WHERE t.x IS NOT NULL
    GROUP BY t.level, t.x, t.y)
SELECT level, x, y, b AS count_baseline, c AS count_current, c - b AS difference,
       CASE WHEN b > 0 THEN CAST(round_even(CAST(c AS DOUBLE) / CAST(b AS DOUBLE) * 100.0, 0) AS BIGINT) - 100
            ELSE c * 100 END AS percent
FROM counts
