WITH leaving AS (
    SELECT pickup_zone AS zone, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
    FROM clean_trips GROUP BY ALL
), arriving AS (
    SELECT dropoff_zone AS zone, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS trips
    FROM clean_trips GROUP BY ALL
)
SELECT zone, hour_start, coalesce(leaving.trips, 0) AS departures, coalesce(arriving.trips, 0) AS arrivals,
       arrivals - departures AS net,
       (sum(net) OVER (PARTITION BY zone, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM leaving FULL JOIN arriving USING (zone, hour_start)
WHERE hour_start IS NOT NULL
