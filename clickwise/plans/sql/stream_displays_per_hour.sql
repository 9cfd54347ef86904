-- Displays and distinct viewers per UTC hour of event time and platform.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, platform,
       count(*)::BIGINT AS displays, count(DISTINCT uuid)::BIGINT AS viewers
FROM (SELECT DISTINCT * FROM display_log)
GROUP BY 1, 2
