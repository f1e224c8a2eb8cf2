-- Smallest and largest gid and the row count.
SELECT min(gid) AS min_key, max(gid) AS max_key, count(*) AS rows FROM address_principals
