-- The kept impression rows: both ids present and a click flag that is NULL, 0 or 1.
SELECT display_id, ad_id, clicked FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL AND (clicked IS NULL OR clicked IN (0, 1))
