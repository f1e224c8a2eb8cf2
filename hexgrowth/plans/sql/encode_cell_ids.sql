-- Text id of every occupied cell at every level.
WITH proj AS (
    SELECT gid AS rid, {PROJECT}
    FROM (SELECT gid, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM address_principals)),
{SEARCH_TAG}
SELECT DISTINCT level, x, y, CAST(x AS VARCHAR) || CAST(y AS VARCHAR) AS hex_pid FROM tagged WHERE x IS NOT NULL
