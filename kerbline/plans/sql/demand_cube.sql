SELECT month, vendor_id, pickup_zone, hour, grouping(month, vendor_id, pickup_zone, hour)::INTEGER AS rolled_up,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers, fsum(distance_km) AS total_km
FROM clean_trips
GROUP BY CUBE (month, vendor_id, pickup_zone, hour)
HAVING count(*) > 0
