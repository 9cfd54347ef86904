-- Sampled displays (portion 0.25) that are held out (fraction 0.2), seed 123.
SELECT DISTINCT display_id
FROM impressions
WHERE display_id IS NOT NULL
  AND cast('0x' || substr(md5('sample:123:' || display_id), 1, 8) AS BIGINT) < 0.25 * 4294967296
  AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) < 0.2 * 4294967296
