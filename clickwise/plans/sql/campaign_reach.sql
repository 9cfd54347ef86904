-- Viewers reached per campaign and day, those new to it, and its reach so far.
WITH ads AS (
    SELECT * FROM promoted_ads WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                               campaign_id NULLS FIRST, advertiser_id NULLS FIRST) = 1
), seen AS (
    SELECT a.campaign_id, d.uuid, CAST(d.event_time AS DATE) AS day
    FROM impressions i JOIN (SELECT DISTINCT * FROM display_log) d USING (display_id) JOIN ads a USING (ad_id)
    WHERE d.uuid IS NOT NULL
), days AS (
    SELECT campaign_id, day, count(*) AS views, count(DISTINCT uuid) AS viewers FROM seen GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT s.uuid) FROM seen s WHERE s.campaign_id = days.campaign_id AND s.day <= days.day)
       - (SELECT count(DISTINCT s.uuid) FROM seen s WHERE s.campaign_id = days.campaign_id AND s.day < days.day)
       AS new_viewers,
       (SELECT count(DISTINCT s.uuid) FROM seen s WHERE s.campaign_id = days.campaign_id AND s.day <= days.day)
       AS reach
FROM days
