WITH days AS (
    SELECT
        ts::DATE AS event_day, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS converted_users,
        converted_users / active_users AS conversion_rate
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY event_day
)
SELECT
    days.*,
    100 * (days.active_users - prior.active_users) / prior.active_users AS active_users_change,
    100 * (days.conversion_rate - prior.conversion_rate) / nullif(prior.conversion_rate, 0) AS conversion_rate_change
FROM days LEFT JOIN days AS prior ON prior.event_day = days.event_day - 1
