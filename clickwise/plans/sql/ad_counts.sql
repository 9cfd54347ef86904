-- Training impressions and clicks per ad (split 0.2, seed 123, all displays).
SELECT ad_id, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE clicked = 1)::BIGINT AS clicks
FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
  AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) >= 0.2 * 4294967296
GROUP BY ad_id
