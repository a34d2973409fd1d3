-- with: typed_rows
SELECT
    src_ord, idcontrato, published_on AS datapublicacao, signed_on AS datacelebracaocontrato, price AS precocontratual,
    duration AS prazoexecucao, centralised AS procedimentocentralizado,
    concat_ws(
        ',',
        CASE WHEN given.datapublicacao <> '' AND published_on IS NULL THEN 'datapublicacao' END,
        CASE WHEN given.datacelebracaocontrato <> '' AND signed_on IS NULL THEN 'datacelebracaocontrato' END,
        CASE WHEN given.precocontratual <> '' AND price IS NULL THEN 'precocontratual' END,
        CASE WHEN given.prazoexecucao <> '' AND duration IS NULL THEN 'prazoexecucao' END,
        CASE WHEN given.procedimentocentralizado <> '' AND centralised IS NULL THEN 'procedimentocentralizado' END
    ) AS bad_columns
FROM typed_rows AS given WHERE NOT is_update
