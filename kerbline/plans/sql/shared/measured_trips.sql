-- Every trip with its calendar fields, zones and distance.
SELECT *,
       pickup_datetime::DATE AS pickup_date,
       day(pickup_datetime)::INTEGER AS day_of_month,
       month(pickup_datetime)::INTEGER AS month,
       hour(pickup_datetime)::INTEGER AS hour,
       dayofyear(pickup_datetime)::INTEGER AS day_of_year,
       dayofweek(pickup_datetime)::INTEGER + 1 AS day_of_week,
       CASE WHEN isfinite(pickup_longitude) AND isfinite(pickup_latitude) THEN
           if(pickup_latitude > 40.542743e0 + (40.915263e0 - 40.542743e0) / 2, 1, 3)
           + if(pickup_longitude > -74.255536e0 + (74.255536e0 - 73.701435e0) / 2, 0, 1)
       END AS pickup_zone,
       CASE WHEN isfinite(dropoff_longitude) AND isfinite(dropoff_latitude) THEN
           if(dropoff_latitude > 40.542743e0 + (40.915263e0 - 40.542743e0) / 2, 1, 3)
           + if(dropoff_longitude > -74.255536e0 + (74.255536e0 - 73.701435e0) / 2, 0, 1)
       END AS dropoff_zone,
       CASE WHEN pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL THEN
           111.18957696 * degrees(2 * asin(sqrt(greatest(0, least(1,
               sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
               + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                 * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)))))
       END AS exact_km,
       round_even(exact_km, 3) AS distance_km,
       pickup_longitude BETWEEN -74.255536 AND -73.701435 AND pickup_latitude BETWEEN 40.542743 AND 40.915263
           AS pickup_inside,
       dropoff_longitude BETWEEN -74.255536 AND -73.701435 AND dropoff_latitude BETWEEN 40.542743 AND 40.915263
           AS dropoff_inside
FROM {input}
