-- Growth year of every joined address.
SELECT p.gid, p.gnaf_pid, d.date_created, CAST(year(d.date_created) AS INTEGER) AS year_added
FROM address_detail d JOIN address_principals p ON d.address_detail_pid = p.gnaf_pid
