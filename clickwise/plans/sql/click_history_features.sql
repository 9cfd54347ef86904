-- Each impression with the counts of its ad and viewer from strictly earlier times.
WITH v AS (
    SELECT i.*, d.uuid, d.event_time
    FROM impressions i JOIN (SELECT DISTINCT * FROM display_log) d USING (display_id) WHERE i.ad_id IS NOT NULL
), shown AS (
    SELECT display_id, uuid, event_time, count(*) FILTER (WHERE clicked = 1) AS clicks FROM v GROUP BY ALL
), moments AS (
    SELECT uuid, event_time, 1 AS displays, clicks, 0 AS reads FROM shown WHERE uuid IS NOT NULL
    UNION ALL SELECT uuid, view_time, 0, 0, 1 FROM page_view_log WHERE uuid IS NOT NULL
), viewers AS (
    SELECT DISTINCT uuid, event_time, sum(displays) OVER w AS displays, sum(clicks) OVER w AS clicks,
           sum(reads) OVER w AS reads
    FROM moments
    WINDOW w AS (PARTITION BY uuid ORDER BY event_time
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT v.display_id, v.ad_id, v.clicked, v.event_time, count(*) OVER w AS ad_views,
       count(*) FILTER (WHERE clicked = 1) OVER w AS ad_clicks,
       CASE WHEN v.uuid IS NOT NULL THEN coalesce(p.displays, 0)::BIGINT END AS viewer_displays,
       CASE WHEN v.uuid IS NOT NULL THEN coalesce(p.clicks, 0)::BIGINT END AS viewer_clicks,
       CASE WHEN v.uuid IS NOT NULL THEN coalesce(p.reads, 0)::BIGINT END AS viewer_reads
FROM v LEFT JOIN viewers p ON p.uuid = v.uuid AND p.event_time = v.event_time
WINDOW w AS (PARTITION BY v.ad_id ORDER BY v.event_time
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
