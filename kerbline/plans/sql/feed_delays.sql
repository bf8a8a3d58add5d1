SELECT vendor_id, held, lines,
       waits[(50 * lines + 99) // 100] AS p50_seconds,
       waits[(90 * lines + 99) // 100] AS p90_seconds,
       waits[(99 * lines + 99) // 100] AS p99_seconds
FROM (
    SELECT vendor_id, coalesce(trim(store_and_fwd_flag, ' ') IN ('Y', 'y'), false) AS held, count(*) AS lines,
           list_sort(list(trunc(epoch(received_at - dropoff_datetime))::BIGINT)) AS waits
    FROM feed_trips
    WHERE dropoff_datetime IS NOT NULL
    GROUP BY ALL
)
