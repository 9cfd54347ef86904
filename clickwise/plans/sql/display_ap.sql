-- AP@12 of each held-out display under the smoothed-CTR ranking.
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
),
firsts AS (
    SELECT *, min(position) OVER (PARTITION BY display_id, ad_id) AS first_pos,
              max(is_click::INT) OVER (PARTITION BY display_id, ad_id) AS relevant
    FROM ranked
),
hits AS (
    SELECT *, (relevant = 1 AND position = first_pos AND position <= 12)::INT AS hit FROM firsts
),
acc AS (
    SELECT *, sum(hit) OVER (PARTITION BY display_id ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits_so_far
    FROM hits
),
ap AS (
    SELECT display_id,
           CASE WHEN sum(is_click::INT) = 0 THEN 0.0
                ELSE sum(CASE WHEN hit = 1 THEN hits_so_far / position ELSE 0.0 END)
                     / least(sum(is_click::INT), 12) END AS ap,
           count(*)::BIGINT AS n_rows
    FROM acc GROUP BY display_id
)
SELECT display_id, ap FROM ap
