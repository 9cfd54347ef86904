-- Every training click (split 0.2, seed 123) with the viewer of its display.
WITH dl AS (SELECT DISTINCT display_id, uuid FROM display_log WHERE uuid IS NOT NULL)
SELECT dl.uuid, i.ad_id, i.display_id
FROM impressions i JOIN dl ON i.display_id = dl.display_id
WHERE i.display_id IS NOT NULL AND i.ad_id IS NOT NULL AND i.clicked = 1
  AND cast('0x' || substr(md5('split:123:' || i.display_id), 1, 8) AS BIGINT) >= 0.2 * 4294967296
