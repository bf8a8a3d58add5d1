SELECT lookup_id,
       (row_number() OVER (PARTITION BY lookup_id ORDER BY km_away, pickup_datetime DESC, id NULLS LAST))::INTEGER AS place,
       id, pickup_datetime, km_away
FROM lookup_distances
WHERE km_away <= 1
QUALIFY place <= 5
