-- with: typed_rows
SELECT
    window_start, count(*) AS row_count, count(*) FILTER (NOT has_id) AS bad_ids,
    count(*) FILTER (price IS NULL) AS bad_prices, count(*) FILTER (centralised IS NULL) AS bad_flags
FROM (SELECT *, received_at::DATE - unnest(range(7))::INTEGER AS window_start FROM typed_rows WHERE NOT is_update)
GROUP BY window_start
