SELECT day_of_year, vendor_id, hour, count(*) AS max_trips
FROM clean_trips
GROUP BY ALL
