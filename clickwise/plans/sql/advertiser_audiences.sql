-- The ten publishers that each advertiser's clickers read more than chance would give.
WITH ads AS (
    SELECT * FROM promoted_ads WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                               campaign_id NULLS FIRST, advertiser_id NULLS FIRST) = 1
), reads AS (
    SELECT DISTINCT p.uuid, m.publisher_id FROM page_view_log p JOIN doc_meta m USING (document_id)
    WHERE p.uuid IS NOT NULL AND m.publisher_id IS NOT NULL
), clickers AS (
    SELECT DISTINCT a.advertiser_id, d.uuid
    FROM impressions i JOIN display_log d USING (display_id) JOIN ads a USING (ad_id)
    WHERE i.clicked = 1 AND d.uuid IN (SELECT uuid FROM page_view_log WHERE uuid IS NOT NULL)
), pairs AS (
    SELECT c.advertiser_id, r.publisher_id, count(*) AS common
    FROM clickers c JOIN reads r USING (uuid) GROUP BY ALL
), scored AS (
    SELECT advertiser_id, publisher_id, s.audience, common,
           round(common - s.audience * k.readers / (SELECT count(DISTINCT uuid) FROM page_view_log), 6) AS excess
    FROM pairs
    JOIN (SELECT advertiser_id, count(*) AS audience FROM clickers GROUP BY ALL) s USING (advertiser_id)
    JOIN (SELECT publisher_id, count(*) AS readers FROM reads GROUP BY ALL) k USING (publisher_id)
)
SELECT advertiser_id,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY excess DESC, publisher_id) AS rank,
       publisher_id, audience, common, excess
FROM scored WHERE excess > 0 QUALIFY rank <= 10
