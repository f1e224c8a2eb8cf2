-- Distinct viewport requests with a missing bound or zoom, and the first missing field.
SELECT viewport_id, session_id, requested_at,
       CASE WHEN west IS NULL THEN 'missing_west' WHEN south IS NULL THEN 'missing_south'
            WHEN east IS NULL THEN 'missing_east' WHEN north IS NULL THEN 'missing_north'
            ELSE 'missing_zoom' END AS reason
FROM (SELECT DISTINCT * FROM viewports)
WHERE west IS NULL OR south IS NULL OR east IS NULL OR north IS NULL OR zoom IS NULL
