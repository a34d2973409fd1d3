-- Each contract once for each of its distinct suppliers.
-- with: supplier_items
SELECT *, count(*) OVER (PARTITION BY idcontrato) AS supplier_count
FROM contracts
JOIN (SELECT DISTINCT idcontrato, code AS supplier FROM supplier_items WHERE code IS NOT NULL) USING (idcontrato)
