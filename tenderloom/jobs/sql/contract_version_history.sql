-- with: typed_rows
WITH publications AS (
    SELECT *, row_number() OVER (ORDER BY received_at, is_update, src_ord) AS turn, [
        tipocontrato, tipoprocedimento, objectocontrato, adjudicante, adjudicatarios, datapublicacao,
        datacelebracaocontrato, precocontratual, cpv, prazoexecucao, localexecucao, fundamentacao,
        procedimentocentralizado, descracordoquadro
    ] AS cells
    FROM typed_rows WHERE has_id
), openings AS (
    SELECT *, lag(cells) OVER (PARTITION BY idcontrato ORDER BY turn) AS earlier
    FROM publications QUALIFY cells IS DISTINCT FROM earlier
)
SELECT
    idcontrato, row_number() OVER timeline AS version_no, received_at AS valid_from,
    lead(received_at) OVER timeline AS valid_to, precocontratual, adjudicatarios,
    coalesce(array_to_string(list_filter(
        [
            'tipocontrato', 'tipoprocedimento', 'objectocontrato', 'adjudicante', 'adjudicatarios', 'datapublicacao',
            'datacelebracaocontrato', 'precocontratual', 'cpv', 'prazoexecucao', 'localexecucao', 'fundamentacao',
            'procedimentocentralizado', 'descracordoquadro'
        ],
        lambda name, cell_no: earlier IS NOT NULL AND cells[cell_no] IS DISTINCT FROM earlier[cell_no]
    ), ','), '') AS changed_columns
FROM openings
WINDOW timeline AS (PARTITION BY idcontrato ORDER BY turn)
