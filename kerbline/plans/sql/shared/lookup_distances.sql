-- Every valid lookup with every clean trip of its hour, and the rounded distance to the trip's pickup.
SELECT lookup_id, id, pickup_datetime, distance_km,
       round_even(111.18957696 * degrees(2 * asin(sqrt(least(1,
           sin(radians(pickup_latitude - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(pickup_latitude))
             * sin(radians(pickup_longitude - longitude) / 2) ** 2)))), 3) AS km_away
FROM point_lookups JOIN {input} ON hour = pickup_hour
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
