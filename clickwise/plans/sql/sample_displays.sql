-- Distinct displays whose 'sample' hash falls below a quarter of the range (seed 123).
SELECT DISTINCT display_id
FROM impressions
WHERE display_id IS NOT NULL
  AND cast('0x' || substr(md5('sample:123:' || display_id), 1, 8) AS BIGINT) < 0.25 * 4294967296
