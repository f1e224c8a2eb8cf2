-- Albers metres of every geocode.
SELECT gid, px, py FROM (
    SELECT gid, {PROJECT}
    FROM (SELECT gid, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM address_principals))
