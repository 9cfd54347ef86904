-- Smoothed training CTR of every ad on each platform where it was clicked.
SELECT i.ad_id, l.platform, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE clicked = 1)) / (count(*) + 10.0) AS ctr
FROM impressions i LEFT JOIN (SELECT DISTINCT display_id, platform FROM display_log) l
     ON i.display_id = l.display_id
WHERE i.display_id IS NOT NULL AND ad_id IS NOT NULL
  AND cast('0x' || substr(md5('split:123:' || i.display_id), 1, 8) AS BIGINT) >= 0.2 * 4294967296
GROUP BY i.ad_id, l.platform
HAVING count(*) FILTER (WHERE clicked = 1) > 0
