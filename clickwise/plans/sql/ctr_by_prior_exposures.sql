-- CTR by the number of earlier displays that showed the viewer the same ad.
WITH shown AS (
    SELECT i.ad_id, i.clicked, d.uuid,
           dense_rank() OVER (PARTITION BY d.uuid, i.ad_id ORDER BY d.event_time, d.display_id) - 1 AS exposures
    FROM impressions i JOIN (SELECT DISTINCT * FROM display_log) d USING (display_id)
    WHERE i.ad_id IS NOT NULL AND d.uuid IS NOT NULL
)
SELECT exposures, count(*) AS views, count(*) FILTER (WHERE clicked = 1) AS clicks,
       (count(*) FILTER (WHERE clicked = 1)) / count(*) AS ctr
FROM shown GROUP BY exposures
