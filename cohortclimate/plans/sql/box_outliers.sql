-- Profiles whose value lies strictly outside its cohort and measure's fences.
WITH parts AS (
    SELECT line,
           regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g') AS s_station,
           regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g') AS s_lat,
           regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g') AS s_lon,
           regexp_replace(substring(line, 32, 6), '^\s+|\s+$', '', 'g') AS s_elev,
           regexp_replace(substring(line, 39, 2), '^\s+|\s+$', '', 'g') AS s_state,
           regexp_replace(substring(line, 42, 30), '^\s+|\s+$', '', 'g') AS s_name,
           regexp_replace(substring(line, 73, 3), '^\s+|\s+$', '', 'g') AS s_gsn,
           regexp_replace(substring(line, 77, 3), '^\s+|\s+$', '', 'g') AS s_hcn,
           regexp_replace(substring(line, 81, 5), '^\s+|\s+$', '', 'g') AS s_wmo
    FROM station_lines
),
stations AS (
    SELECT DISTINCT s_station AS station, CAST(s_lat AS DOUBLE) AS latitude,
           CAST(s_lon AS DOUBLE) AS longitude, CAST(s_elev AS DOUBLE) AS elevation,
           NULLIF(s_state, '') AS state, s_name AS name, NULLIF(s_gsn, '') AS gsn_flag,
           NULLIF(s_hcn, '') AS hcn_crn_flag, NULLIF(s_wmo, '') AS wmo_id
    FROM parts
    WHERE s_station <> ''
      AND regexp_full_match(s_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(s_lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(s_elev, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
kept AS (
    SELECT station, observation, value, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date
    FROM daily_readings
    WHERE date >= '20150101' AND date <= '20181231' AND (regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
      AND qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
),
enriched AS (
    SELECT k.station, k.observation, k.value, k.date, s.latitude, s.longitude, s.elevation, s.name
    FROM kept k JOIN stations s ON k.station = s.station
),
profiles AS (
    SELECT name, station,
           avg(CASE WHEN observation = 'TMAX' THEN value END) / 10 AS avg_tmax,
           avg(CASE WHEN observation = 'TMIN' THEN value END) / 10 AS avg_tmin,
           avg(CASE WHEN observation = 'PRCP' THEN value END) AS avg_prcp
    FROM enriched
    GROUP BY name, station
    HAVING count(CASE WHEN observation = 'TMAX' THEN 1 END) > 0
       AND count(CASE WHEN observation = 'TMIN' THEN 1 END) > 0
       AND count(CASE WHEN observation = 'PRCP' THEN 1 END) > 0
),
labels AS (
    SELECT station, lower(regexp_replace(cohort, '^\s+|\s+$', '', 'g')) AS label
    FROM cohort_members
),
members AS (
    SELECT station, min(label) AS cohort, min(label) = 'popular' AS is_popular
    FROM labels WHERE label IN ('popular', 'unpopular')
    GROUP BY station HAVING min(label) = max(label)
),
cohort_profiles AS (
    SELECT p.name, p.station, m.cohort, p.avg_tmax, p.avg_tmin, p.avg_prcp
    FROM profiles p JOIN members m ON p.station = m.station
),
cohort_long AS (
    SELECT name, station, cohort, 'avg_tmax' AS measure, avg_tmax AS value FROM cohort_profiles
    UNION ALL SELECT name, station, cohort, 'avg_tmin', avg_tmin FROM cohort_profiles
    UNION ALL SELECT name, station, cohort, 'avg_prcp', avg_prcp FROM cohort_profiles
),
q AS (
    SELECT cohort, measure,
           CAST(quantile_cont(value, 0.25) AS DOUBLE) AS q1,
           CAST(quantile_cont(value, 0.75) AS DOUBLE) AS q3
    FROM cohort_long WHERE value IS NOT NULL GROUP BY cohort, measure
)
SELECT l.cohort, l.measure, l.name, l.station, l.value
FROM cohort_long l JOIN q ON l.cohort = q.cohort AND l.measure = q.measure
WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)
