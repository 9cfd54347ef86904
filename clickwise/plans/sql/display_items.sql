-- Each held-out display's (ad_id, clicked) pairs, sorted, as one list.
SELECT display_id,
       list({'ad_id': ad_id, 'clicked': clicked} ORDER BY ad_id, clicked NULLS FIRST) AS items
FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
  AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) < 0.2 * 4294967296
GROUP BY display_id
