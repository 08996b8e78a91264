-- Rows, distinct stations, unit and mean in physical units per element of the raw feed.
SELECT r.observation, u.unit, count(*) AS rows, count(DISTINCT r.station) AS stations,
       CASE WHEN u.divisor IS NOT NULL THEN
            avg(CASE WHEN r.value IS NOT NULL AND r.qflag IS NULL THEN r.value END) / u.divisor END
         AS mean_in_units
FROM daily_readings r LEFT JOIN element_units u ON u.element = r.observation
GROUP BY r.observation, u.unit, u.divisor
