-- with: contracts
WITH priced AS (
    SELECT * FROM contracts WHERE price IS NOT NULL
), leaders AS (
    SELECT tipocontrato AS leader, row_number() OVER (ORDER BY sum(price) DESC, tipocontrato) AS place
    FROM priced WHERE tipocontrato NOT IN ('', 'Other') GROUP BY tipocontrato QUALIFY place <= 4
)
SELECT
    coalesce(leader, 'Other') AS category, coalesce(place, 5) AS slot, count(*) AS contracts, sum(price) AS total_value,
    sum(price)::DOUBLE / nullif((SELECT sum(price) FROM priced), 0) AS value_share
FROM priced LEFT JOIN leaders ON leader = tipocontrato
GROUP BY category, slot
