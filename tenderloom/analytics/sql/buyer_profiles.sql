-- with: awards
SELECT
    buyer, count(*) AS contracts, coalesce(sum(price), 0) AS total_value,
    list(price ORDER BY price NULLS LAST)[(count(price) + 1) // 2] AS median_price,
    (SELECT count(DISTINCT supplier) FROM awards WHERE awards.buyer = own.buyer) AS suppliers,
    min(signed_on) AS first_signed, max(signed_on) AS last_signed,
    first(division ORDER BY in_division DESC, division) AS main_division
FROM (SELECT *, count(division) OVER (PARTITION BY buyer, division) AS in_division FROM contracts) AS own
WHERE buyer IS NOT NULL GROUP BY buyer
