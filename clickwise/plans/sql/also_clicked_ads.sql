-- The ten ads whose clickers overlap most with each clicked ad's own.
WITH clickers AS (
    SELECT DISTINCT i.ad_id, l.uuid
    FROM impressions i JOIN display_log l ON i.display_id = l.display_id
    WHERE i.ad_id IS NOT NULL AND i.clicked = 1 AND l.uuid IS NOT NULL
), sizes AS (
    SELECT ad_id, count(*) AS n FROM clickers GROUP BY ad_id
), pairs AS (
    SELECT a.ad_id, b.ad_id AS neighbor_id, count(*)::BIGINT AS common
    FROM clickers a JOIN clickers b ON a.uuid = b.uuid AND a.ad_id <> b.ad_id
    GROUP BY a.ad_id, b.ad_id
), scored AS (
    SELECT p.ad_id, neighbor_id, common, common / (s.n + t.n - common)::DOUBLE AS similarity
    FROM pairs p JOIN sizes s ON p.ad_id = s.ad_id JOIN sizes t ON neighbor_id = t.ad_id
)
SELECT ad_id, rank::INT AS rank, neighbor_id, common, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY similarity DESC, neighbor_id) AS rank
      FROM scored)
WHERE rank <= 10
