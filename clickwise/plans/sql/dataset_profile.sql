-- Five size counts; every distinct count counts a NULL as one value.
SELECT 'views' AS metric, count(*)::BIGINT AS value FROM page_view_log
UNION ALL SELECT 'viewers', (SELECT count(*) FROM (SELECT DISTINCT uuid FROM page_view_log))::BIGINT
UNION ALL SELECT 'displays', (SELECT count(*) FROM (SELECT DISTINCT display_id FROM impressions))::BIGINT
UNION ALL SELECT 'ads', (SELECT count(*) FROM (SELECT DISTINCT ad_id FROM impressions))::BIGINT
UNION ALL SELECT 'events_displays', (SELECT count(*) FROM (SELECT DISTINCT display_id FROM display_log))::BIGINT
