-- The rows of both feeds with their typed values and the attributes that the reports use.
SELECT
    *,
    coalesce(regexp_full_match(idcontrato, '[1-9][0-9]*'), false) AS has_id,
    nullif(string_split(adjudicante, ' - ')[1], '') AS buyer,
    CASE WHEN regexp_matches(cpv, '^[0-9]{2}') THEN left(cpv, 2) END AS division,
    CASE WHEN regexp_full_match(datapublicacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND datapublicacao >= '0001'
        THEN try_cast(datapublicacao AS DATE) END AS published_on,
    CASE WHEN regexp_full_match(datacelebracaocontrato, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND datacelebracaocontrato >= '0001'
        THEN try_cast(datacelebracaocontrato AS DATE) END AS signed_on,
    CASE WHEN regexp_full_match(precocontratual, '-?[0-9]{1,16}([.,][0-9]{1,2})?')
        THEN try_cast(replace(precocontratual, ',', '.') AS DECIMAL(18, 2)) END AS price,
    CASE WHEN regexp_full_match(prazoexecucao, '-?[0-9]{1,18}([.]0+)?')
        THEN try_cast(split_part(prazoexecucao, '.', 1) AS BIGINT) END AS duration,
    CASE procedimentocentralizado WHEN 'Sim' THEN true WHEN 'Não' THEN false END AS centralised
FROM (SELECT *, false AS is_update FROM contract_rows UNION ALL SELECT *, true FROM contract_updates)
