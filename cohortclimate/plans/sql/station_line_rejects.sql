-- Station-file lines that cannot be parsed, one row per copy, with the reason.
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
)
SELECT line, CASE WHEN s_station = '' THEN 'blank_id' ELSE 'bad_number' END AS reason
FROM parts
WHERE s_station = ''
   OR NOT coalesce(regexp_full_match(s_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
   OR NOT coalesce(regexp_full_match(s_lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
   OR NOT coalesce(regexp_full_match(s_elev, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
