SELECT max(trips) AS max_trips
FROM (SELECT count(*) AS trips FROM feed_measured GROUP BY day_of_year, vendor_id, hour)
