SELECT
    window_start_ms,
    count(*) FILTER (received_us < close_us) AS on_time,
    count(*) FILTER (received_us >= close_us) AS late
FROM windowed_deliveries
GROUP BY window_start_ms
