-- Geocodes with the 0.3 km hexagon that strictly contains them; none for invalid or on-edge points.
WITH proj AS (
    SELECT gid AS rid, {PROJECT}
    FROM (SELECT gid, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM address_principals)),
{SEARCH_TAG}
SELECT rid AS gid, x, y FROM hits WHERE level = 0
