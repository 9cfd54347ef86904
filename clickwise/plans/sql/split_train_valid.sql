-- Valid rows of the quarter sample, each tagged with its side of the split.
SELECT display_id, ad_id, clicked,
       CASE WHEN cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
                 < 0.2 * 4294967296 THEN 'valid' ELSE 'train' END AS split
FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
  AND cast('0x' || substr(md5('sample:123:' || display_id), 1, 8) AS BIGINT) < 0.25 * 4294967296
