-- with: keyed_rows
SELECT
    idcontrato, precocontratual, idadjudicante_fk, codigocpv_fk, idlocalizacao, idtipocontrato, idfundamentacao,
    delivery = 2 AS is_new
FROM keyed_rows
QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY delivery, src_ord) = 1
