SELECT vendor_id, day_of_year, hour, count(*) AS trips
FROM feed_measured
WHERE pickup_datetime IS NOT NULL
GROUP BY vendor_id, day_of_year, hour
QUALIFY row_number() OVER (PARTITION BY vendor_id, day_of_year ORDER BY trips DESC, hour) = 1
