-- Displays seen, impressions and clicks per viewer of the display log.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
dl AS (SELECT DISTINCT * FROM display_log)
SELECT dl.uuid, count(DISTINCT v.display_id)::BIGINT AS displays, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE v.clicked = 1)::BIGINT AS clicks
FROM v JOIN dl ON v.display_id = dl.display_id
WHERE dl.uuid IS NOT NULL
GROUP BY dl.uuid
