-- with: awards, flat
SELECT
    supplier, count(*) AS listed_contracts, count(*) FILTER (missed) AS missed_contracts,
    coalesce(sum(price) FILTER (missed), 0) AS missed_value
FROM (
    SELECT *, NOT EXISTS (FROM flat WHERE flat.idcontrato = awards.idcontrato AND idadjudicatario = supplier) AS missed
    FROM awards
)
GROUP BY supplier HAVING missed_contracts > 0
