-- Rows and keys of each link between the tables that point to nothing.
WITH links AS (
    SELECT 'impressions.display_id' AS link, display_id AS key, display_id IN (SELECT display_id FROM display_log WHERE display_id IS NOT NULL) AS known
    FROM impressions
    UNION ALL
    SELECT 'impressions.ad_id' AS link, ad_id AS key, ad_id IN (SELECT ad_id FROM promoted_ads WHERE ad_id IS NOT NULL) AS known
    FROM impressions
    UNION ALL
    SELECT 'display_log.display_id' AS link, display_id AS key, display_id IN (SELECT display_id FROM impressions WHERE display_id IS NOT NULL) AS known
    FROM display_log
    UNION ALL
    SELECT 'promoted_ads.document_id' AS link, document_id AS key, document_id IN (SELECT document_id FROM doc_meta WHERE document_id IS NOT NULL) AS known
    FROM promoted_ads
    UNION ALL
    SELECT 'display_log.document_id' AS link, document_id AS key, document_id IN (SELECT document_id FROM doc_meta WHERE document_id IS NOT NULL) AS known
    FROM display_log
    UNION ALL
    SELECT 'page_view_log.document_id' AS link, document_id AS key, document_id IN (SELECT document_id FROM doc_meta WHERE document_id IS NOT NULL) AS known
    FROM page_view_log
), names AS (SELECT unnest(['impressions.display_id', 'impressions.ad_id', 'display_log.display_id', 'promoted_ads.document_id', 'display_log.document_id', 'page_view_log.document_id']) AS link)
SELECT link, count(l.link) AS rows, count(l.link) FILTER (WHERE key IS NULL) AS null_rows,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT known) AS missing_rows,
       count(DISTINCT key) FILTER (WHERE NOT known) AS missing_keys
FROM names LEFT JOIN links l USING (link)
GROUP BY link
