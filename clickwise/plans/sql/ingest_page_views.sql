-- The page-view log, every row as stored.
SELECT uuid, document_id, view_time, platform, geo_location, traffic_source FROM page_view_log
