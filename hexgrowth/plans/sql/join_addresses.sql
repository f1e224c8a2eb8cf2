-- Address records paired with their geocodes on the exact id, every pair kept.
SELECT p.gid, p.gnaf_pid, p.alias_principal, d.date_created,
       CAST(p.latitude AS DOUBLE) AS latitude, CAST(p.longitude AS DOUBLE) AS longitude
FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid
