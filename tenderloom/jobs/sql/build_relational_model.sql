-- with: awards, places
SELECT
    idcontrato, published_on AS datapublicacao, signed_on AS datacelebracaocontrato, price AS precocontratual,
    duration AS prazoexecucao, nullif(objectocontrato, '') AS objectocontrato,
    nullif(fundamentacao, '') AS fundamentacao,
    centralised AS procedimentocentralizado, nullif(descracordoquadro, '') AS descracordoquadro,
    buyer AS idadjudicante, cpv_code AS cpv,
    CASE WHEN buyer IS NOT NULL THEN nullif(regexp_extract(
        first_value(adjudicante) OVER (PARTITION BY buyer ORDER BY src_ord), '(?s) - (.*)', 1
    ), '') END AS nomeadjudicante,
    CASE WHEN cpv_code IS NOT NULL THEN nullif(regexp_extract(
        first_value(given.cpv) OVER (PARTITION BY cpv_code ORDER BY src_ord), '(?s) - (.*)', 1
    ), '') END AS descrcpv,
    (SELECT count(*) FROM awards WHERE idcontrato = given.idcontrato) AS supplier_count,
    (SELECT count(*) FROM places WHERE idcontrato = given.idcontrato) AS location_count
FROM (SELECT *, nullif(string_split(cpv, ' - ')[1], '') AS cpv_code FROM contracts) AS given
