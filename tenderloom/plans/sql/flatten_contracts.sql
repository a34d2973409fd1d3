-- with: flat
SELECT
    src_ord, idcontrato, tipocontrato, tipoprocedimento, objectocontrato, datapublicacao, datacelebracaocontrato,
    precocontratual, prazoexecucao, fundamentacao, procedimentocentralizado, descracordoquadro,
    idadjudicante AS idadjudicante_fk, codigocpv AS codigocpv_fk, pais, distrito, concelho
FROM flat
