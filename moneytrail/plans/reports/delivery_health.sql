WITH hours AS (
    SELECT
        floor(publish_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
        count(*) AS deliveries,
        count(*) FILTER (message_id IS NULL) AS without_id,
        count(*) FILTER (NOT is_first) AS redeliveries,
        count(*) FILTER (is_first AND reason IS NOT NULL) AS undecodable,
        list_sort(list(floor((received_us - publish_us) / 1000)::BIGINT)) AS lags
    FROM numbered_deliveries JOIN decode_transfers USING (delivery_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags),
    lags[(50 * deliveries + 99) // 100] AS lag_p50_ms,
    lags[(99 * deliveries + 99) // 100] AS lag_p99_ms,
    lags[-1] AS lag_max_ms
FROM hours
