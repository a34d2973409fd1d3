-- The ids are those given when the rows arrive in one batch or in file order.
-- with: flat
SELECT
    pais, distrito, concelho, row_number() OVER (ORDER BY min(src_ord)) AS idlocalizacao,
    count(*) AS row_count, min(src_ord) AS first_src_ord
FROM flat GROUP BY pais, distrito, concelho
