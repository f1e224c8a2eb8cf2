-- Per level: joined addresses with no cell, split into invalid points and points on an edge.
WITH joined AS (
    SELECT CAST(p.longitude AS DOUBLE) AS lon, CAST(p.latitude AS DOUBLE) AS lat
    FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid),
proj AS (SELECT row_number() OVER () AS rid, {PROJECT} FROM joined),
{SEARCH_TAG}
SELECT lv.level,
       count(t.rid) FILTER (WHERE t.x IS NULL) AS untagged,
       count(t.rid) FILTER (WHERE p.px IS NULL) AS invalid,
       count(t.rid) FILTER (WHERE p.px IS NOT NULL AND t.x IS NULL) AS on_edge
FROM lv LEFT JOIN tagged t ON t.level = lv.level LEFT JOIN proj p ON p.rid = t.rid
GROUP BY lv.level
