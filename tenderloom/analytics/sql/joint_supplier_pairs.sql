-- with: awards
WITH listings AS (SELECT idcontrato, supplier, count(*) OVER (PARTITION BY supplier) AS listed FROM awards)
SELECT
    a.supplier AS supplier_a, b.supplier AS supplier_b, count(*) AS shared_contracts,
    a.listed AS contracts_a, b.listed AS contracts_b, count(*) / (a.listed + b.listed - count(*)) AS overlap
FROM listings AS a JOIN listings AS b ON a.idcontrato = b.idcontrato AND a.supplier < b.supplier
GROUP BY a.supplier, b.supplier, a.listed, b.listed
