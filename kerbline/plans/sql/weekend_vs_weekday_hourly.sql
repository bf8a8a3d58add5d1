WITH days AS (
    SELECT nullif(count(DISTINCT pickup_date) FILTER (day_of_week IN (1, 7)), 0) AS weekend_days,
           nullif(count(DISTINCT pickup_date) FILTER (day_of_week NOT IN (1, 7)), 0) AS working_days
    FROM clean_trips
)
SELECT pickup_zone, hour,
       count(*) FILTER (day_of_week IN (1, 7)) / max(weekend_days) AS weekend_mean,
       count(*) FILTER (day_of_week NOT IN (1, 7)) / max(working_days) AS weekday_mean,
       weekend_mean / nullif(weekday_mean, 0) AS ratio
FROM clean_trips, days
WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_zone, hour
