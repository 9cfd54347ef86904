-- Every held-out display's rows ranked by smoothed CTR (reg 10), with score and position.
WITH valid_rows AS (
    SELECT display_id, ad_id, clicked, coalesce(clicked = 1, false) AS is_click,
           cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT) AS h
    FROM impressions
    WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
),
ctr AS (
    SELECT ad_id, sum(is_click::INT) / (count(*) + 10.0) AS score
    FROM valid_rows WHERE h >= 0.2 * 4294967296
    GROUP BY ad_id HAVING sum(is_click::INT) > 0
),
ranked AS (
    SELECT v.display_id, v.ad_id, v.clicked, v.is_click, coalesce(c.score, 0.0) AS score,
           row_number() OVER (PARTITION BY v.display_id
                              ORDER BY coalesce(c.score, 0.0) DESC, v.ad_id, v.is_click DESC,
                                       v.clicked NULLS FIRST)::INT AS position
    FROM valid_rows v LEFT JOIN ctr c ON v.ad_id = c.ad_id
    WHERE v.h < 0.2 * 4294967296
)
SELECT display_id, position, ad_id, clicked, score FROM ranked
