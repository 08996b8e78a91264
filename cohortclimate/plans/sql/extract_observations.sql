-- Clean readings of 2015-2018 without quality flag, joined to every station row of their id.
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
)
SELECT station, observation, value, date, latitude, longitude, elevation, name FROM enriched
