-- GeoJSON decimal places of every distinct viewport request.
SELECT viewport_id, zoom,
       CAST(1 + length(regexp_extract(split_part(printf('%.9f', 156543.03390625 / pow(2.0, zoom)
            / (2 * pi() * 6378137.0 / 360.0)), '.', 2), '^0*')) AS INTEGER) AS decimal_places
FROM (SELECT DISTINCT * FROM viewports)
