SELECT lookup_id, count(km_away) AS trips, avg(distance_km) AS avg_km
FROM point_lookups LEFT JOIN (FROM lookup_distances WHERE km_away <= 0.2) USING (lookup_id)
GROUP BY ALL
