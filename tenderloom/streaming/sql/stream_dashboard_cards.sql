-- with: contracts
SELECT
    date_trunc('month', signed_on)::DATE AS month_start, count(*) AS contracts, coalesce(sum(price), 0) AS total_value,
    count(DISTINCT buyer) AS active_buyers, avg(price) AS average_value
FROM contracts WHERE signed_on IS NOT NULL GROUP BY month_start
