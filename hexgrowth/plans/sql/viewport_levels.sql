-- Grid level and width of every distinct viewport request.
SELECT v.viewport_id, v.zoom, lv.level, lv.width_km
FROM (SELECT DISTINCT * FROM viewports) v
LEFT JOIN {LEVELS} lv ON v.zoom IS NOT NULL AND lv.level = least(9, greatest(0, 13 - v.zoom))
