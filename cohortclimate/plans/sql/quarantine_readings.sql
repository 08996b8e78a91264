-- Every reading extraction drops, with the first rule it fails.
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
ids AS (SELECT DISTINCT station FROM stations),
tagged AS (
    SELECT r.*,
           CASE WHEN NOT coalesce((regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL), false) THEN 'bad_date'
                WHEN NOT (date >= '20150101' AND date <= '20181231') THEN 'out_of_range'
                WHEN qflag IS NOT NULL THEN 'quality_flag'
                WHEN NOT coalesce(observation IN ('TMAX', 'TMIN', 'PRCP'), false) THEN 'other_element'
                WHEN r.station NOT IN (SELECT station FROM ids) THEN 'unknown_station'
           END AS reason
    FROM daily_readings r
)
SELECT station, date, observation, value, mflag, qflag, sflag, obstime, received_at, reason
FROM tagged WHERE reason IS NOT NULL
