-- with: awards
SELECT
    descracordoquadro, count(*) AS contracts, count(DISTINCT buyer) AS buyers,
    (SELECT count(DISTINCT supplier) FROM awards WHERE awards.descracordoquadro = own.descracordoquadro) AS suppliers,
    coalesce(sum(price), 0) AS total_value, count(*) FILTER (centralised) AS centralised_contracts,
    min(signed_on) AS first_signed, max(signed_on) AS last_signed
FROM contracts AS own WHERE descracordoquadro <> '' GROUP BY descracordoquadro
