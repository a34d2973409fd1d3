-- with: contracts
WITH timed AS (
    SELECT signed_on, duration, price FROM contracts WHERE signed_on IS NOT NULL AND duration >= 1
), calendar AS (
    SELECT unnest(generate_series(min(signed_on), max(signed_on), INTERVAL 1 DAY))::DATE AS calendar_day FROM timed
)
SELECT
    calendar_day, count(*) FILTER (signed_on = calendar_day) AS started,
    count(*) FILTER (calendar_day - signed_on < duration) AS running,
    coalesce(sum(price) FILTER (calendar_day - signed_on < duration), 0) AS running_value
FROM calendar JOIN timed ON signed_on <= calendar_day
GROUP BY calendar_day
