-- with: places
SELECT
    (3 - bit_count(grouping(pais, distrito, concelho)))::BIGINT AS geo_depth, pais, distrito, concelho,
    count(DISTINCT idcontrato) AS contracts, coalesce(fsum(share), 0) AS allocated_value
FROM (
    SELECT places.*, price::DOUBLE / count(*) OVER (PARTITION BY idcontrato) AS share
    FROM places JOIN contracts USING (idcontrato)
)
GROUP BY ROLLUP (pais, distrito, concelho) HAVING count(*) > 0
