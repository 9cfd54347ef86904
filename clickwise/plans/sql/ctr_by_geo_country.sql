-- Impressions, clicks and CTR per viewer country (geo_location up to its first '>').
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
dl AS (SELECT DISTINCT * FROM display_log)
SELECT CASE WHEN dl.geo_location IS NULL THEN NULL
            ELSE split_part(dl.geo_location, '>', 1) END AS country,
       count(*)::BIGINT AS views, count(*) FILTER (WHERE v.clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE v.clicked = 1)) / count(*) AS ctr
FROM v LEFT JOIN dl ON v.display_id = dl.display_id
GROUP BY 1
