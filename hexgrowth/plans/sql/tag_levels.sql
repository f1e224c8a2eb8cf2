-- Every geocode tagged at every level by the 18-candidate search.
WITH proj AS (
    SELECT gid AS rid, {PROJECT}
    FROM (SELECT gid, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM address_principals)),
{SEARCH_TAG}
SELECT rid AS gid, level, x, y FROM tagged
