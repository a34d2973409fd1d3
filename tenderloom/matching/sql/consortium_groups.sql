-- with: awards
WITH RECURSIVE links AS (
    SELECT DISTINCT a.supplier AS source, b.supplier AS target FROM awards AS a JOIN awards AS b USING (idcontrato)
), reached (supplier, origin) AS (
    SELECT source, source FROM links GROUP BY source HAVING source = min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = supplier WHERE target > origin
)
SELECT supplier, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY supplier
