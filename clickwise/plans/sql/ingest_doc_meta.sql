-- One row per document, the smallest by (source_id, publisher_id, publish_time), NULL first.
SELECT document_id, source_id, publisher_id, publish_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY source_id NULLS FIRST,
                                 publisher_id NULLS FIRST, publish_time NULLS FIRST) AS rn
    FROM doc_meta
) WHERE rn = 1
