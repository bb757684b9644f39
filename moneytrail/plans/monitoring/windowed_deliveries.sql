-- First deliveries with their half-second window and the moment at which it closes.
SELECT floor(publish_ms / 500)::BIGINT * 500 AS window_start_ms, (window_start_ms + 600) * 1000 AS close_us, received_us
FROM numbered_deliveries
WHERE is_first
