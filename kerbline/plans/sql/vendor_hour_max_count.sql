SELECT vendor_id, hour, count(*) AS max_trips, day_of_year
FROM clean_trips
GROUP BY vendor_id, hour, day_of_year
QUALIFY row_number() OVER (PARTITION BY vendor_id, hour ORDER BY max_trips DESC, day_of_year) = 1
