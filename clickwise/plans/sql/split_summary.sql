-- Displays and rows on each side of the split (0.2, seed 123), warm and cold ads.
WITH v AS (
    SELECT display_id, ad_id, clicked,
           cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
               < 0.2 * 4294967296 AS held_out
    FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
),
ads AS (SELECT ad_id, bool_or(NOT held_out AND clicked = 1) AS warm FROM v GROUP BY ad_id)
SELECT 'train_displays' AS metric, (SELECT count(DISTINCT display_id) FROM v WHERE NOT held_out)::BIGINT AS value
UNION ALL SELECT 'train_rows', (SELECT count(*) FROM v WHERE NOT held_out)::BIGINT
UNION ALL SELECT 'valid_displays', (SELECT count(DISTINCT display_id) FROM v WHERE held_out)::BIGINT
UNION ALL SELECT 'valid_rows', (SELECT count(*) FROM v WHERE held_out)::BIGINT
UNION ALL SELECT 'warm_ads', (SELECT count(*) FROM ads WHERE warm)::BIGINT
UNION ALL SELECT 'cold_ads', (SELECT count(*) FROM ads WHERE NOT warm)::BIGINT
