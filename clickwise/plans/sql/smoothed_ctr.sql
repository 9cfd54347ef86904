-- Smoothed training CTR, clicks / (views + 10), of every ad with a training click.
SELECT ad_id, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE clicked = 1)) / (count(*) + 10.0) AS ctr
FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
  AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) >= 0.2 * 4294967296
GROUP BY ad_id
HAVING count(*) FILTER (WHERE clicked = 1) > 0
