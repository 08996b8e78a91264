-- Readings delivered more than once with disagreeing values.
SELECT station, date, observation, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(value) AS min_value, max(value) AS max_value
FROM daily_readings WHERE date IS NOT NULL
GROUP BY station, date, observation
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
