-- The keyed table after streaming the whole feed equals the latest delivery per key.
WITH latest AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, observation, value,
           mflag, qflag, sflag, obstime, received_at
    FROM daily_readings WHERE (regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY station, date, observation
        ORDER BY received_at DESC NULLS LAST, value DESC NULLS LAST, qflag DESC NULLS LAST,
                 mflag DESC NULLS LAST, sflag DESC NULLS LAST, obstime DESC NULLS LAST) = 1
)
SELECT * FROM latest
