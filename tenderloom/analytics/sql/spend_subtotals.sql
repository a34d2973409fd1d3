-- with: contracts
SELECT
    if(grouping(signing_year) = 0, 'y', '') || if(grouping(division) = 0, 'd', '')
        || if(grouping(tipoprocedimento) = 0, 'p', '') AS grouped_by,
    signing_year, division, tipoprocedimento,
    count(*) AS contracts, coalesce(sum(price), 0) AS total_value, avg(price) AS average_value
FROM (
    SELECT year(signed_on) AS signing_year, division, nullif(tipoprocedimento, '') AS tipoprocedimento, price
    FROM contracts
)
GROUP BY CUBE (signing_year, division, tipoprocedimento) HAVING count(*) > 0
