-- with: flat
SELECT row_number() OVER (ORDER BY min(src_ord)) AS idlocalizacao, pais, distrito, concelho
FROM flat GROUP BY pais, distrito, concelho
