-- Impressions, clicks and CTR per page that displayed the ads, with its publisher.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
dl AS (SELECT DISTINCT * FROM display_log)
SELECT dl.document_id, min(dm.publisher_id) AS publisher_id, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE v.clicked = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE v.clicked = 1)) / count(*) AS ctr
FROM v LEFT JOIN dl ON v.display_id = dl.display_id
LEFT JOIN doc_meta dm ON dl.document_id = dm.document_id
GROUP BY dl.document_id
