-- with: contracts
SELECT month_start::DATE AS month_start, count(idcontrato) AS contracts, coalesce(sum(price), 0) AS total_value
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(signed_on)), max(signed_on), INTERVAL 1 MONTH)) AS month_start
    FROM contracts
)
LEFT JOIN contracts ON date_trunc('month', signed_on) = month_start
GROUP BY ALL
