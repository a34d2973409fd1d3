-- with: contracts
SELECT
    coalesce(tipoprocedimento, '') AS tipoprocedimento, count(*) AS contracts,
    count(*) / sum(count(*)) OVER () AS contract_share
FROM contracts GROUP BY 1
