-- Shape of the impression log: rows, displays, ads and irregular displays.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
d AS (
    SELECT display_id, count(*) AS n, count(*) FILTER (WHERE clicked = 1) AS clicks
    FROM v GROUP BY display_id
),
p AS (SELECT count(*) AS pairs FROM (SELECT DISTINCT display_id, ad_id FROM v))
SELECT 'rows' AS metric, (SELECT count(*) FROM impressions)::BIGINT AS value
UNION ALL SELECT 'valid_rows', (SELECT count(*) FROM v)::BIGINT
UNION ALL SELECT 'displays', (SELECT count(*) FROM d)::BIGINT
UNION ALL SELECT 'ads', (SELECT count(DISTINCT ad_id) FROM v)::BIGINT
UNION ALL SELECT 'no_click_displays', (SELECT count(*) FROM d WHERE clicks = 0)::BIGINT
UNION ALL SELECT 'multi_click_displays', (SELECT count(*) FROM d WHERE clicks >= 2)::BIGINT
UNION ALL SELECT 'long_displays', (SELECT count(*) FROM d WHERE n > 12)::BIGINT
UNION ALL SELECT 'repeated_pair_rows', ((SELECT count(*) FROM v) - (SELECT pairs FROM p))::BIGINT
UNION ALL SELECT 'bad_clicked_rows',
    (SELECT count(*) FROM v WHERE clicked IS NULL OR clicked NOT IN (0, 1))::BIGINT
