-- with: contracts
SELECT idcontrato, tipoprocedimento, stratum_size, stratum_size / ceil(stratum_size / 100) AS sample_weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY tipoprocedimento) AS stratum_size
    FROM (SELECT idcontrato, coalesce(tipoprocedimento, '') AS tipoprocedimento FROM contracts)
)
QUALIFY row_number() OVER (PARTITION BY tipoprocedimento ORDER BY sha256('audit:' || idcontrato))
    <= ceil(stratum_size / 100)
