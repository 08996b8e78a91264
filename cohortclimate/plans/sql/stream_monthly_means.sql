-- Monthly mean per station and element over readings that arrived within 30 days after the month.
WITH r AS (
    SELECT station, observation, value, received_at,
           CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d
    FROM daily_readings
    WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
      AND qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
)
SELECT station, observation, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows,
       count(value) AS n_values, avg(value) AS mean_value
FROM r
WHERE epoch_us(received_at) < (date_diff('day', DATE '1970-01-01', last_day(d)) + 30) * 86400000000
GROUP BY ALL
