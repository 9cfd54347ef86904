-- Impressions, clicks and CTR per advertiser of each ad's smallest catalogue row.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
chosen AS (
    SELECT ad_id, document_id, campaign_id, advertiser_id,
           row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                              campaign_id NULLS FIRST, advertiser_id NULLS FIRST) AS rn
    FROM promoted_ads WHERE ad_id IS NOT NULL
    QUALIFY rn = 1
)
SELECT c.advertiser_id, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE v.clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE v.clicked = 1)) / count(*) AS ctr
FROM v LEFT JOIN chosen c ON v.ad_id = c.ad_id
GROUP BY c.advertiser_id
