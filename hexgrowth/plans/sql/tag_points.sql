-- The 0.3 km hexagon of every geocode, with its text id.
WITH proj AS (
    SELECT gid AS rid, {PROJECT}
    FROM (SELECT gid, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM address_principals)),
{SEARCH_TAG}
SELECT rid AS gid, x, y, CAST(x AS VARCHAR) || CAST(y AS VARCHAR) AS hex_pid FROM tagged WHERE level = 0
