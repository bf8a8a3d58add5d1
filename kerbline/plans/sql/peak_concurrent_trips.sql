WITH rides AS (
    SELECT * FROM clean_trips WHERE dropoff_datetime > pickup_datetime
)
SELECT m.vendor_id, m.pickup_date, count(*) AS peak_trips, m.pickup_datetime AS peak_at
FROM (SELECT DISTINCT vendor_id, pickup_date, pickup_datetime FROM rides) m
JOIN rides r ON r.vendor_id IS NOT DISTINCT FROM m.vendor_id
            AND r.pickup_datetime <= m.pickup_datetime AND m.pickup_datetime < r.dropoff_datetime
GROUP BY m.vendor_id, m.pickup_date, m.pickup_datetime
QUALIFY row_number() OVER (PARTITION BY m.vendor_id, m.pickup_date ORDER BY peak_trips DESC, peak_at) = 1
