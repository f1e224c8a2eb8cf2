-- Geocodes with the tagging columns, coordinates as doubles.
SELECT gid, gnaf_pid, alias_principal, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
FROM address_principals
