WITH RECURSIVE panes(window_start_ms, close_us, times, pane_index, fired_us, messages, new_messages) AS (
    SELECT window_start_ms, close_us, list_sort(list(received_us)), -1, NULL::BIGINT, 0::BIGINT, 0::BIGINT
    FROM windowed_deliveries
    WHERE received_us < close_us
    GROUP BY window_start_ms, close_us
    UNION ALL
    SELECT
        window_start_ms, close_us, times, pane_index + 1, next_firing,
        len(list_filter(times, lambda t: t < next_firing)) AS held, held - messages
    FROM (SELECT *, least(times[messages + 1] + 500000, close_us) AS next_firing FROM panes WHERE messages < len(times))
)
SELECT window_start_ms, pane_index, floor(fired_us / 1000)::BIGINT AS fired_ms, messages, new_messages
FROM panes
WHERE pane_index >= 0
