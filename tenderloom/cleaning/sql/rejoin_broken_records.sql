WITH marked AS (
    SELECT
        *,
        coalesce(regexp_full_match(idcontrato, '[1-9][0-9]*'), false) AS has_id,
        coalesce(
            adjudicante, adjudicatarios, datapublicacao, datacelebracaocontrato, precocontratual, cpv, prazoexecucao,
            localexecucao, fundamentacao, procedimentocentralizado, descracordoquadro
        ) IS NULL AS is_cut,
        is_cut AND coalesce(tipocontrato, tipoprocedimento, objectocontrato) IS NULL AS is_middle
    FROM contract_rows
)
SELECT
    head.src_ord, head.idcontrato, head.tipocontrato, head.tipoprocedimento,
    coalesce(head.objectocontrato, '') || string_agg(chr(10) || coalesce(line.idcontrato, ''), '' ORDER BY line.src_ord)
        AS objectocontrato,
    tail.tipocontrato AS adjudicante, tail.tipoprocedimento AS adjudicatarios, tail.objectocontrato AS datapublicacao,
    tail.adjudicante AS datacelebracaocontrato, tail.adjudicatarios AS precocontratual, tail.datapublicacao AS cpv,
    tail.datacelebracaocontrato AS prazoexecucao, tail.precocontratual AS localexecucao, tail.cpv AS fundamentacao,
    tail.prazoexecucao AS procedimentocentralizado, tail.localexecucao AS descracordoquadro,
    count(*) + 1 AS fragments
FROM (SELECT * FROM marked WHERE has_id AND is_cut) AS head
ASOF JOIN (SELECT * FROM marked WHERE NOT is_middle) AS tail ON head.src_ord < tail.src_ord
JOIN marked AS line ON line.src_ord > head.src_ord AND line.src_ord <= tail.src_ord
WHERE NOT tail.has_id AND tail.prazoexecucao IN ('Sim', 'Não')
GROUP BY 1, 2, 3, 4, head.objectocontrato, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16
QUALIFY head.src_ord = min(head.src_ord) OVER (PARTITION BY max(line.src_ord))
