-- with: contracts
SELECT
    row_number() OVER (ORDER BY published_on DESC NULLS LAST, idcontrato) AS row_no, idcontrato, published_on,
    CASE WHEN buyer IS NOT NULL THEN nullif(regexp_extract(
        first_value(adjudicante) OVER (PARTITION BY buyer ORDER BY src_ord), '(?s) - (.*)', 1
    ), '') END AS buyer_name,
    CASE WHEN cpv_code <> '' THEN nullif(regexp_extract(
        first_value(cpv) OVER (PARTITION BY cpv_code ORDER BY src_ord), '(?s) - (.*)', 1
    ), '') END AS cpv_description,
    price, tipoprocedimento
FROM (SELECT *, string_split(cpv, ' - ')[1] AS cpv_code FROM contracts)
QUALIFY row_no <= 5 AND published_on IS NOT NULL
