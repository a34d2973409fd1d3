-- with: places
SELECT idcontrato, dense_rank() OVER (ORDER BY first_seen) AS idlocal, pais, distrito, concelho
FROM (SELECT *, min(seen_at) OVER (PARTITION BY pais, distrito, concelho) AS first_seen FROM places)
