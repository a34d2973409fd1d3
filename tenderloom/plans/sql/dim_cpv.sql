-- with: flat
SELECT codigocpv, first(descricaocpv ORDER BY src_ord) AS descricaocpv FROM flat GROUP BY codigocpv
