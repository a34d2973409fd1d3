WITH records AS (
    SELECT * EXCLUDE (src_ord, received_at) FROM contract_rows
), differences AS (
    SELECT idcontrato, list(column_name) AS differing
    FROM (
        SELECT idcontrato, column_name
        FROM records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (idcontrato))))
        GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
    )
    GROUP BY idcontrato
)
SELECT idcontrato, row_count, versions, kept_src_ord, coalesce(array_to_string(list_filter(
    [
        'tipocontrato', 'tipoprocedimento', 'objectocontrato', 'adjudicante', 'adjudicatarios', 'datapublicacao',
        'datacelebracaocontrato', 'precocontratual', 'cpv', 'prazoexecucao', 'localexecucao', 'fundamentacao',
        'procedimentocentralizado', 'descracordoquadro'
    ],
    lambda name: list_contains(differing, name)
), ','), '') AS differing_columns
FROM (SELECT idcontrato, count(*) AS row_count, min(src_ord) AS kept_src_ord FROM contract_rows GROUP BY idcontrato)
JOIN (SELECT idcontrato, count(DISTINCT records) AS versions FROM records GROUP BY idcontrato) USING (idcontrato)
LEFT JOIN differences USING (idcontrato)
WHERE row_count > 1
