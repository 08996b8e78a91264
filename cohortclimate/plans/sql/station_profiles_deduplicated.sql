-- Profiles computed from the latest delivery of each reading.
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
latest AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, observation, value,
           mflag, qflag, sflag, obstime, received_at
    FROM daily_readings WHERE (regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY station, date, observation
        ORDER BY received_at DESC NULLS LAST, value DESC NULLS LAST, qflag DESC NULLS LAST,
                 mflag DESC NULLS LAST, sflag DESC NULLS LAST, obstime DESC NULLS LAST) = 1
),
kept AS (
    SELECT station, observation, value, date FROM latest
    WHERE date BETWEEN DATE '2015-01-01' AND DATE '2018-12-31'
      AND qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
),
enriched AS (SELECT k.*, s.name FROM kept k JOIN stations s ON k.station = s.station),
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
)
SELECT name, station, avg_tmax, avg_tmin, avg_prcp FROM profiles
