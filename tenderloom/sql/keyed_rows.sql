-- The rows of the extract followed by the updates, with the ids that a star built from both gives them.
SELECT
    *,
    dense_rank() OVER (ORDER BY place_seen) AS idlocalizacao,
    dense_rank() OVER (ORDER BY type_seen) AS idtipocontrato,
    dense_rank() OVER (ORDER BY basis_seen) AS idfundamentacao
FROM (
    SELECT
        *,
        string_split(adjudicante, ' - ')[1] AS idadjudicante_fk,
        string_split(cpv, ' - ')[1] AS codigocpv_fk,
        min([delivery, src_ord]) OVER (PARTITION BY string_split(localexecucao, ', ')[1:3]) AS place_seen,
        min([delivery, src_ord]) OVER (PARTITION BY tipocontrato, tipoprocedimento) AS type_seen,
        min([delivery, src_ord]) OVER (PARTITION BY fundamentacao) AS basis_seen
    FROM (
        SELECT
            delivery, src_ord, coalesce(idcontrato, 'nan') AS idcontrato,
            coalesce(COLUMNS(* EXCLUDE (delivery, src_ord, received_at, idcontrato)), '')
        FROM (SELECT *, 1 AS delivery FROM contract_rows UNION SELECT *, 2 FROM contract_updates)
    )
)
