-- The ten most similar warm ads of each profiled cold ad, by brute force over all pairs.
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
),
warm_profiles AS (
    SELECT w.ad_id, p.document_id, p.campaign_id, p.advertiser_id, p.source_id,
           p.publisher_id, w.ctr
    FROM warm w LEFT JOIN profiles p ON w.ad_id = p.ad_id
),
pairs AS (
    SELECT c.ad_id, w.ad_id AS neighbor_id, w.ctr,
           ((p.document_id IS NOT DISTINCT FROM w.document_id)::INT
            + (p.campaign_id IS NOT DISTINCT FROM w.campaign_id)::INT
            + (p.advertiser_id IS NOT DISTINCT FROM w.advertiser_id)::INT
            + (p.source_id IS NOT DISTINCT FROM w.source_id)::INT
            + (p.publisher_id IS NOT DISTINCT FROM w.publisher_id)::INT)::INT AS similarity
    FROM cold c JOIN profiles p ON c.ad_id = p.ad_id, warm_profiles w
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY similarity DESC, neighbor_id)::INT AS rank
    FROM pairs QUALIFY rank <= 10
)
SELECT ad_id, rank, neighbor_id, similarity, ctr FROM nearest
