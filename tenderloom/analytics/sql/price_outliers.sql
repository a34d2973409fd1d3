-- with: contracts
WITH priced AS (
    SELECT idcontrato, division, coalesce(tipoprocedimento, '') AS tipoprocedimento, price
    FROM contracts WHERE division IS NOT NULL AND price > 0
), quartiles AS (
    SELECT
        division, tipoprocedimento,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3,
        count(*) AS group_size
    FROM priced GROUP BY division, tipoprocedimento
)
SELECT * FROM priced JOIN quartiles USING (division, tipoprocedimento) WHERE price > q3 + 3 * (q3 - q1)::DECIMAL(30, 2)
