-- Readings, late readings (over 30 days), largest delay and late share per station and element.
WITH d AS (
    SELECT station, observation,
           epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS BIGINT) * 86400000000 AS delay
    FROM daily_readings WHERE (regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
)
SELECT station, observation, count(*) AS readings,
       count(CASE WHEN delay > 30 * 86400000000 THEN 1 END) AS late,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days,
       count(CASE WHEN delay > 30 * 86400000000 THEN 1 END) / count(*) AS late_share
FROM d GROUP BY station, observation
