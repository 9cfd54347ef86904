-- Impressions, clicks and smoothed CTR (reg 10) per ad over the whole log.
SELECT ad_id, count(*)::BIGINT AS views, count(*) FILTER (WHERE clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE clicked = 1)) / (count(*) + 10.0) AS ctr
FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
GROUP BY ad_id
