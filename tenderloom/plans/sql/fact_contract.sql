-- with: keyed_rows
SELECT
    idcontrato, objectocontrato, datapublicacao, datacelebracaocontrato, precocontratual, prazoexecucao,
    procedimentocentralizado, descracordoquadro, idadjudicante_fk, codigocpv_fk,
    idlocalizacao, idtipocontrato, idfundamentacao
FROM keyed_rows WHERE delivery = 1
QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY src_ord) = 1
