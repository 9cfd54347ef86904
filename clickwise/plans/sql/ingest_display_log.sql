-- The display log with re-delivered copies collapsed to one row per display.
SELECT DISTINCT display_id, uuid, document_id, event_time, platform, geo_location
FROM display_log
