-- with: awards
SELECT buyer, supplier, days.signed_on, count(*) AS window_contracts, coalesce(sum(price), 0) AS window_value
FROM (SELECT DISTINCT buyer, supplier, signed_on FROM awards) AS days JOIN awards USING (buyer, supplier)
WHERE days.signed_on - awards.signed_on BETWEEN 0 AND 29
GROUP BY ALL HAVING count(*) >= 2
