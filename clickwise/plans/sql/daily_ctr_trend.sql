-- Displays, impressions, clicks and CTR per UTC day of the display time.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
dl AS (SELECT DISTINCT * FROM display_log)
SELECT cast(timezone('UTC', dl.event_time) AS DATE) AS day,
       count(DISTINCT v.display_id)::BIGINT AS displays, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE v.clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE v.clicked = 1)) / count(*) AS ctr
FROM v LEFT JOIN dl ON v.display_id = dl.display_id
GROUP BY 1
