-- with: flat
SELECT row_number() OVER (ORDER BY min(src_ord)) AS idtipocontrato, tipocontrato, tipoprocedimento
FROM flat GROUP BY tipocontrato, tipoprocedimento
