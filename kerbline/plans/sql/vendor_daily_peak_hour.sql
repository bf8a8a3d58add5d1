SELECT vendor_id, day_of_year, hour, count(*) AS trips
FROM clean_trips
WHERE day_of_year BETWEEN 1 AND 7
GROUP BY vendor_id, day_of_year, hour
QUALIFY row_number() OVER (PARTITION BY vendor_id, day_of_year ORDER BY trips DESC, hour) = 1
