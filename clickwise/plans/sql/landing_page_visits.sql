-- When the viewer of each click first opened the ad's landing page.
WITH ads AS (
    SELECT * FROM promoted_ads WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                               campaign_id NULLS FIRST, advertiser_id NULLS FIRST) = 1
), clicks AS (
    SELECT DISTINCT i.display_id, i.ad_id, d.uuid, a.document_id, d.event_time
    FROM impressions i JOIN display_log d USING (display_id) JOIN ads a USING (ad_id)
    WHERE i.clicked = 1 AND d.uuid IS NOT NULL AND a.document_id IS NOT NULL
)
SELECT c.display_id, c.ad_id, c.uuid, c.document_id, c.event_time, min(p.view_time) AS visit_time
FROM clicks c LEFT JOIN page_view_log p
  ON p.uuid = c.uuid AND p.document_id = c.document_id AND p.view_time >= c.event_time
GROUP BY ALL
