-- with: corrected_contracts
WITH records AS (
    SELECT state, received_at, idcontrato, struct_pack(
        idcontrato, tipocontrato, tipoprocedimento, objectocontrato, adjudicante, adjudicatarios, datapublicacao,
        datacelebracaocontrato, precocontratual, cpv, prazoexecucao, localexecucao, fundamentacao,
        procedimentocentralizado, descracordoquadro
    ) AS cells
    FROM (SELECT *, 'before' AS state FROM contracts UNION ALL SELECT *, 'after' FROM corrected_contracts)
)
SELECT
    unnest(winner.cells), winner.received_at,
    CASE WHEN stored.idcontrato IS NULL THEN 'inserted' WHEN winner.cells IS DISTINCT FROM stored.cells THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM records AS winner LEFT JOIN records AS stored ON stored.idcontrato = winner.idcontrato AND stored.state = 'before'
WHERE winner.state = 'after'
