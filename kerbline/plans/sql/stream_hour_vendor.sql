SELECT hour, vendor_id, count(*) AS trips
FROM feed_measured
GROUP BY ALL
