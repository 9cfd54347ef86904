-- The kept impression rows of the streamed log: both ids present, click flag NULL, 0 or 1.
SELECT display_id, ad_id, clicked FROM impressions
WHERE display_id IS NOT NULL AND ad_id IS NOT NULL AND (clicked IS NULL OR clicked IN (0, 1))
