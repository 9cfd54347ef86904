-- Viewers of the sampled training displays (portion 0.25, split 0.2, seed 123).
WITH keys AS (
    SELECT DISTINCT display_id FROM impressions
    WHERE display_id IS NOT NULL
      AND cast('0x' || substr(md5('sample:123:' || display_id), 1, 8) AS BIGINT) < 0.25 * 4294967296
      AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) >= 0.2 * 4294967296
)
SELECT DISTINCT dl.display_id, dl.uuid
FROM display_log dl JOIN keys k ON dl.display_id = k.display_id
