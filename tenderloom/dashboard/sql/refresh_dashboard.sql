-- with: contracts
WITH cards AS (
    SELECT
        date_trunc('month', signed_on)::DATE AS month_start, count(*) AS contracts,
        coalesce(sum(price), 0) AS total_value,
        count(DISTINCT buyer) AS active_buyers,
        count(DISTINCT buyer) FILTER (centralised) / nullif(active_buyers, 0) AS conversion_rate,
        avg(price) AS average_value
    FROM contracts WHERE signed_on IS NOT NULL GROUP BY month_start
)
SELECT
    cards.*,
    100 * (cards.total_value - prior.total_value)::DOUBLE / nullif(prior.total_value, 0) AS total_value_change,
    100 * (cards.active_buyers - prior.active_buyers) / nullif(prior.active_buyers, 0) AS active_buyers_change,
    100 * (cards.conversion_rate - prior.conversion_rate) / nullif(prior.conversion_rate, 0) AS conversion_rate_change,
    100 * (cards.average_value - prior.average_value) / nullif(prior.average_value, 0) AS average_value_change
FROM cards LEFT JOIN cards AS prior ON prior.month_start = cards.month_start - INTERVAL 1 MONTH
