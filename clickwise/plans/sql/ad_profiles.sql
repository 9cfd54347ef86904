-- One profile per catalogued ad: its smallest catalogue row and its document's source and publisher.
WITH valid_rows AS (
    SELECT display_id, ad_id, clicked, coalesce(clicked = 1, false) AS is_click,
           cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
               < 0.01 * 4294967296 AS held_out
    FROM impressions
    WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
),
activity AS (
    SELECT ad_id, count(*) FILTER (WHERE NOT held_out) AS views,
           count(*) FILTER (WHERE NOT held_out AND is_click) AS clicks
    FROM valid_rows GROUP BY ad_id
),
warm AS (SELECT ad_id, clicks / (views + 10.0) AS ctr FROM activity WHERE clicks > 0),
cold AS (SELECT ad_id FROM activity WHERE clicks = 0),
chosen AS (
    SELECT ad_id, document_id, campaign_id, advertiser_id,
           row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                              campaign_id NULLS FIRST, advertiser_id NULLS FIRST) AS rn
    FROM promoted_ads WHERE ad_id IS NOT NULL
),
profiles AS (
    SELECT c.ad_id, c.document_id, c.campaign_id, c.advertiser_id, d.source_id, d.publisher_id
    FROM chosen c LEFT JOIN doc_meta d ON c.document_id = d.document_id
    WHERE c.rn = 1
)
SELECT ad_id, document_id, campaign_id, advertiser_id, source_id, publisher_id FROM profiles
