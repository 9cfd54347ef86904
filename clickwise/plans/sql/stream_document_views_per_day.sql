-- Page views and distinct readers per UTC day and document.
SELECT cast(timezone('UTC', view_time) AS DATE) AS day, document_id,
       count(*)::BIGINT AS views, count(DISTINCT uuid)::BIGINT AS readers
FROM page_view_log
GROUP BY 1, 2
