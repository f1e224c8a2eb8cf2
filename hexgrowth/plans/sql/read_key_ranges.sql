-- Each geocode's disjoint gid range out of six.
WITH b AS (SELECT min(gid) AS lo, max(gid) AS hi FROM address_principals),
plan AS (
    SELECT lo, CASE WHEN (hi - lo) / 6.0 < 10 THEN 10 ELSE CAST(floor((hi - lo) / 6.0) AS BIGINT) + 1 END AS w FROM b)
SELECT gid, range_id, lo - 1 + range_id * w AS lower_bound, lo - 1 + (range_id + 1) * w AS upper_bound
FROM (SELECT a.gid, CAST(floor((a.gid - p.lo) / p.w) AS INTEGER) AS range_id, p.lo, p.w
      FROM address_principals a CROSS JOIN plan p)
