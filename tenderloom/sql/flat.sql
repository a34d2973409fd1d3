-- Every row as the star sees it: missing cells filled, composite cells split, lists left whole.
SELECT
    *,
    string_split(adjudicante, ' - ')[1] AS idadjudicante,
    string_split(adjudicatarios, ' - ')[1] AS idadjudicatario,
    string_split(cpv, ' - ')[1] AS codigocpv,
    CASE WHEN contains(adjudicante, ' - ') THEN regexp_extract(adjudicante, '(?s) - (.*)', 1) END AS nomeadjudicante,
    CASE WHEN contains(adjudicatarios, ' - ') THEN regexp_extract(adjudicatarios, '(?s) - (.*)', 1) END
        AS nomeadjudicatario,
    CASE WHEN contains(cpv, ' - ') THEN regexp_extract(cpv, '(?s) - (.*)', 1) END AS descricaocpv,
    string_split(localexecucao, ', ')[1] AS pais,
    string_split(localexecucao, ', ')[2] AS distrito,
    string_split(localexecucao, ', ')[3] AS concelho,
    src_ord = min(src_ord) OVER (PARTITION BY idcontrato) AS is_kept
FROM (
    SELECT
        src_ord, coalesce(idcontrato, 'nan') AS idcontrato,
        coalesce(COLUMNS(* EXCLUDE (src_ord, received_at, idcontrato)), '')
    FROM contract_rows
)
