SELECT *, trunc(epoch(silent_until - silent_from))::BIGINT AS seconds
FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until FROM trip_feed)
WHERE silent_until - silent_from > INTERVAL 2 HOURS
