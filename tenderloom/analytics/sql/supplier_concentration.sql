-- with: awards
WITH paid AS (
    SELECT * FROM awards WHERE buyer IS NOT NULL AND price > 0
), totals AS (
    SELECT buyer, sum(price) AS total_value FROM (SELECT DISTINCT idcontrato, buyer, price FROM paid) GROUP BY buyer
)
SELECT
    buyer, total_value, count(*) AS suppliers, max(fraction) AS top_fraction, sum(fraction * fraction) AS concentration
FROM (
    SELECT buyer, total_value, sum(price::DOUBLE / supplier_count) / total_value AS fraction
    FROM paid JOIN totals USING (buyer) GROUP BY buyer, total_value, supplier
)
GROUP BY ALL
