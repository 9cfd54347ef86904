-- MAP@12 of four scorers on one split (0.2, seed 123): smoothed CTR, its reverse order,
-- raw CTR and CTR with the similar-ad fallback (scores rounded to 9 decimals).
WITH valid_rows AS (
    SELECT display_id, ad_id, clicked, coalesce(clicked = 1, false) AS is_click,
           cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
               < 0.2 * 4294967296 AS held_out
    FROM impressions
    WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
),
activity AS (
    SELECT ad_id, count(*) FILTER (WHERE NOT held_out) AS views,
           count(*) FILTER (WHERE NOT held_out AND is_click) AS clicks
    FROM valid_rows GROUP BY ad_id
),
warm AS (SELECT ad_id, clicks / (views + 10.0) AS ctr FROM activity WHERE clicks > 0),
cold AS (SELECT ad_id FROM activity WHERE clicks = 0),
chosen AS (
    SELECT ad_id, document_id, campaign_id, advertiser_id,
           row_number() OVER (PARTITION BY ad_id ORDER BY document_id NULLS FIRST,
                              campaign_id NULLS FIRST, advertiser_id NULLS FIRST) AS rn
    FROM promoted_ads WHERE ad_id IS NOT NULL
),
profiles AS (
    SELECT c.ad_id, c.document_id, c.campaign_id, c.advertiser_id, d.source_id, d.publisher_id
    FROM chosen c LEFT JOIN doc_meta d ON c.document_id = d.document_id
    WHERE c.rn = 1
),
warm_profiles AS (
    SELECT w.ad_id, p.document_id, p.campaign_id, p.advertiser_id, p.source_id,
           p.publisher_id, w.ctr
    FROM warm w LEFT JOIN profiles p ON w.ad_id = p.ad_id
),
pairs AS (
    SELECT c.ad_id, w.ad_id AS neighbor_id, w.ctr,
           ((p.document_id IS NOT DISTINCT FROM w.document_id)::INT
            + (p.campaign_id IS NOT DISTINCT FROM w.campaign_id)::INT
            + (p.advertiser_id IS NOT DISTINCT FROM w.advertiser_id)::INT
            + (p.source_id IS NOT DISTINCT FROM w.source_id)::INT
            + (p.publisher_id IS NOT DISTINCT FROM w.publisher_id)::INT)::INT AS similarity
    FROM cold c JOIN profiles p ON c.ad_id = p.ad_id, warm_profiles w
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY similarity DESC, neighbor_id)::INT AS rank
    FROM pairs QUALIFY rank <= 10
),
neighbor_mean AS (SELECT ad_id, avg(ctr) AS score FROM nearest GROUP BY ad_id),
fallback AS (
    SELECT a.ad_id, coalesce(w.ctr, n.score, 0.0) AS score,
           CASE WHEN w.ctr IS NOT NULL THEN 'ctr' WHEN n.score IS NOT NULL THEN 'neighbors'
                ELSE 'none' END AS source
    FROM activity a LEFT JOIN warm w ON a.ad_id = w.ad_id
    LEFT JOIN neighbor_mean n ON a.ad_id = n.ad_id
),
scores AS (
    SELECT 'ctr' AS ranker, ad_id, ctr AS score FROM warm
    UNION ALL SELECT 'ctr_ascending', ad_id, -ctr FROM warm
    UNION ALL SELECT 'ctr_raw', ad_id, clicks / views FROM activity WHERE clicks > 0
    UNION ALL SELECT 'ctr_fallback', ad_id, round(score, 9) FROM fallback
),
rankers AS (SELECT unnest(['ctr', 'ctr_ascending', 'ctr_raw', 'ctr_fallback']) AS ranker),
ranked AS (
    SELECT r.ranker, v.display_id, v.ad_id, v.is_click,
           row_number() OVER (PARTITION BY r.ranker, v.display_id
                              ORDER BY coalesce(s.score, 0.0) DESC, v.ad_id, v.is_click DESC,
                                       v.clicked NULLS FIRST) AS position
    FROM valid_rows v CROSS JOIN rankers r
    LEFT JOIN scores s ON s.ranker = r.ranker AND s.ad_id = v.ad_id
    WHERE v.held_out
),
firsts AS (
    SELECT *, min(position) OVER (PARTITION BY ranker, display_id, ad_id) AS first_pos,
              max(is_click::INT) OVER (PARTITION BY ranker, display_id, ad_id) AS relevant
    FROM ranked
),
hits AS (
    SELECT *, (relevant = 1 AND position = first_pos AND position <= 12)::INT AS hit FROM firsts
),
acc AS (
    SELECT *, sum(hit) OVER (PARTITION BY ranker, display_id ORDER BY position
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits_so_far
    FROM hits
),
ap AS (
    SELECT ranker, display_id,
           CASE WHEN sum(is_click::INT) = 0 THEN 0.0
                ELSE sum(CASE WHEN hit = 1 THEN hits_so_far / position ELSE 0.0 END)
                     / least(sum(is_click::INT), 12) END AS ap
    FROM acc GROUP BY ranker, display_id
)
SELECT ranker, count(*)::BIGINT AS n_displays, avg(ap)::DOUBLE AS map_at_k FROM ap GROUP BY ranker
