-- The first ten impression rows by display_id, ad_id, clicked, NULL first.
SELECT display_id, ad_id, clicked FROM impressions
ORDER BY display_id NULLS FIRST, ad_id NULLS FIRST, clicked NULLS FIRST
LIMIT 10
