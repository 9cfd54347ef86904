-- Every impression with its viewer, page, ad and document attributes.
WITH ads AS (
    SELECT * FROM promoted_ads WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                               campaign_id NULLS FIRST, advertiser_id NULLS FIRST) = 1
)
SELECT i.display_id, i.ad_id, i.clicked, d.uuid, d.event_time, d.platform, d.geo_location,
       d.document_id AS page_document_id, p.source_id AS page_source_id,
       p.publisher_id AS page_publisher_id, a.document_id AS landing_document_id, a.campaign_id,
       a.advertiser_id, l.source_id AS landing_source_id, l.publisher_id AS landing_publisher_id
FROM impressions i
LEFT JOIN (SELECT DISTINCT * FROM display_log) d ON d.display_id = i.display_id
LEFT JOIN ads a ON a.ad_id = i.ad_id
LEFT JOIN doc_meta p ON p.document_id = d.document_id
LEFT JOIN doc_meta l ON l.document_id = a.document_id
WHERE i.display_id IS NOT NULL AND i.ad_id IS NOT NULL
