-- The twenty most shown ads, ties by smaller id, with their share of all valid rows.
WITH v AS (SELECT * FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL),
a AS (
    SELECT ad_id, count(*)::BIGINT AS views,
           count(*) FILTER (WHERE clicked = 1)::BIGINT AS clicks
    FROM v GROUP BY ad_id
)
SELECT (row_number() OVER (ORDER BY views DESC, ad_id))::INT AS rank, ad_id, views, clicks,
       views / (SELECT count(*) FROM v) AS share
FROM a ORDER BY views DESC, ad_id LIMIT 20
