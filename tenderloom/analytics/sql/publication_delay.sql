-- with: contracts
SELECT
    buyer, year(published_on) AS publication_year, count(*) AS contracts,
    count(*) FILTER (delay < 0) AS published_early, avg(delay) AS mean_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
    max(delay) AS max_days
FROM (SELECT *, published_on - signed_on AS delay FROM contracts)
WHERE buyer IS NOT NULL AND delay IS NOT NULL GROUP BY buyer, publication_year
