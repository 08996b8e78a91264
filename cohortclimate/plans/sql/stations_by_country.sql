-- Stations, labelled and popular stations per country code of the station file.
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
labels AS (
    SELECT station, lower(regexp_replace(cohort, '^\s+|\s+$', '', 'g')) AS label
    FROM cohort_members
),
members AS (
    SELECT station, min(label) AS cohort, min(label) = 'popular' AS is_popular
    FROM labels WHERE label IN ('popular', 'unpopular')
    GROUP BY station HAVING min(label) = max(label)
),
SELECT substring(s.station, 1, 2) AS code,
       regexp_replace(c.name, '^\s+|\s+$', '', 'g') AS country,
       count(*) AS stations, count(m.station) AS labelled,
       count(CASE WHEN m.is_popular THEN 1 END) AS popular
FROM (SELECT DISTINCT station FROM stations) s
LEFT JOIN members m ON m.station = s.station
LEFT JOIN country_codes c ON c.code = substring(s.station, 1, 2)
GROUP BY ALL
