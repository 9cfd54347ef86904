-- MAP@12 of the CTR ranking (split 0.2, seed 123) for each smoothing constant.
WITH valid_rows AS (
    SELECT display_id, ad_id, clicked, coalesce(clicked = 1, false) AS is_click,
           cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
               < 0.2 * 4294967296 AS held_out
    FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
),
regs AS (SELECT unnest([0, 1, 2, 5, 10, 20, 50, 100, 200]) AS reg),
counts AS (
    SELECT ad_id, count(*) AS views, sum(is_click::INT) AS clicks
    FROM valid_rows WHERE NOT held_out GROUP BY ad_id HAVING sum(is_click::INT) > 0
),
scores AS (SELECT r.reg, c.ad_id, c.clicks / (c.views + r.reg) AS score FROM counts c, regs r),
ranked AS (
    SELECT r.reg, v.display_id, v.ad_id, v.is_click,
           row_number() OVER (PARTITION BY r.reg, v.display_id
                              ORDER BY coalesce(s.score, 0.0) DESC, v.ad_id, v.is_click DESC,
                                       v.clicked NULLS FIRST) AS position
    FROM valid_rows v CROSS JOIN regs r
    LEFT JOIN scores s ON s.reg = r.reg AND s.ad_id = v.ad_id
    WHERE v.held_out
),
firsts AS (
    SELECT *, min(position) OVER (PARTITION BY reg, display_id, ad_id) AS first_pos,
              max(is_click::INT) OVER (PARTITION BY reg, display_id, ad_id) AS relevant
    FROM ranked
),
hits AS (
    SELECT *, (relevant = 1 AND position = first_pos AND position <= 12)::INT AS hit FROM firsts
),
acc AS (
    SELECT *, sum(hit) OVER (PARTITION BY reg, display_id ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits_so_far
    FROM hits
),
ap AS (
    SELECT reg, display_id,
           CASE WHEN sum(is_click::INT) = 0 THEN 0.0
                ELSE sum(CASE WHEN hit = 1 THEN hits_so_far / position ELSE 0.0 END)
                     / least(sum(is_click::INT), 12) END AS ap
    FROM acc GROUP BY reg, display_id
)
SELECT reg, count(*)::BIGINT AS n_displays, avg(ap)::DOUBLE AS map_at_k FROM ap GROUP BY reg
