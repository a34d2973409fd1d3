-- with: import_outcomes
SELECT
    cells[1] AS idcontrato, cells[2] AS objectocontrato, cells[3] AS datapublicacao, cells[4] AS datacelebracaocontrato,
    CASE WHEN regexp_full_match(cells[5], '-?[0-9]{1,16}([.,][0-9]{1,2})?')
        THEN try_cast(replace(cells[5], ',', '.') AS DECIMAL(18, 2)) END AS precocontratual,
    CASE WHEN regexp_full_match(cells[6], '-?[0-9]{1,18}([.]0+)?')
        THEN try_cast(split_part(cells[6], '.', 1) AS BIGINT) END AS prazoexecucao,
    cells[7] AS procedimentocentralizado, cells[8] AS descracordoquadro,
    cells[9] AS idadjudicante_fk, cells[10] AS codigocpv_fk,
    cells[11]::BIGINT AS idlocalizacao, cells[12]::BIGINT AS idtipocontrato, cells[13]::BIGINT AS idfundamentacao
FROM import_outcomes WHERE table_name = 'T_FATO_CONTRATO' AND outcome = 'loaded'
