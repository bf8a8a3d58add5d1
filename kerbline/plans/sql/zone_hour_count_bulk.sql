SELECT lookup_id, zone, (SELECT count(*) FROM clean_trips WHERE pickup_zone = zone AND hour = pickup_hour) AS trips
FROM (
    SELECT *,
       CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN
           if(latitude > 40.542743e0 + (40.915263e0 - 40.542743e0) / 2, 1, 3)
           + if(longitude > -74.255536e0 + (74.255536e0 - 73.701435e0) / 2, 0, 1)
       END AS zone
    FROM point_lookups
)
