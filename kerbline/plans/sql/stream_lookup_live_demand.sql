SELECT lookup_id, zone, count(line_id) AS trips
FROM (
    SELECT *,
       CASE WHEN isfinite(longitude) AND isfinite(latitude) THEN
           if(latitude > 40.542743e0 + (40.915263e0 - 40.542743e0) / 2, 1, 3)
           + if(longitude > -74.255536e0 + (74.255536e0 - 73.701435e0) / 2, 0, 1)
       END AS zone
    FROM point_lookups
)
LEFT JOIN feed_measured ON pickup_zone = zone AND received_at > asked_at - INTERVAL 1 HOUR AND received_at <= asked_at
GROUP BY ALL
