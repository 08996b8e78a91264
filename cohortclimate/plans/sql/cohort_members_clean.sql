-- One clean label per station listed with exactly one valid label.
WITH labels AS (
    SELECT station, lower(regexp_replace(cohort, '^\s+|\s+$', '', 'g')) AS label
    FROM cohort_members
),
members AS (
    SELECT station, min(label) AS cohort, min(label) = 'popular' AS is_popular
    FROM labels WHERE label IN ('popular', 'unpopular')
    GROUP BY station HAVING min(label) = max(label)
)
SELECT station, cohort, is_popular FROM members
