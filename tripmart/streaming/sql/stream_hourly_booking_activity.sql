WITH changes AS (
    SELECT DISTINCT change_id, change_type, changed_at, received_at FROM flight_booking_changes
)
SELECT date_trunc('hour', changed_at) AS hour_start,
       change_type,
       count(*) AS total_changes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
       floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM changes
GROUP BY ALL
