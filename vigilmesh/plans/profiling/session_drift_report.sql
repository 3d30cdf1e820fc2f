WITH dated AS (
    SELECT floor(opened_epoch / 604800)::BIGINT AS week_no, * FROM net_sessions
    WHERE opened_epoch IS NOT NULL
),
cells AS (
    SELECT
        week_no, unnest(['transport', 'cipher', 'agent']) AS column_name,
        unnest([transport, cipher, agent]) AS val, NULL::DOUBLE AS x
    FROM dated
    UNION ALL
    SELECT week_no, column_name, NULL, if(isfinite(x), x + 0, NULL)
    FROM (
        SELECT
            week_no,
            unnest(['packet_bytes', 'login_tries', 'failed_tries', 'duration_s', 'reputation',
                    'sensor_build', 'flagged']) AS column_name,
            unnest([packet_bytes, login_tries, failed_tries, duration_s, reputation, sensor_build,
                    flagged]::DOUBLE[]) AS x
        FROM dated
    )
),
pairs AS (
    SELECT
        week_no, column_name, lag(week_no) OVER by_week AS previous_week_no, n, n_missing,
        lag(n) OVER by_week AS n_previous
    FROM (
        SELECT week_no, column_name, count(val) + count(x) AS n, count(*) - n AS n_missing
        FROM cells GROUP BY week_no, column_name
    )
    WINDOW by_week AS (PARTITION BY column_name ORDER BY week_no)
    QUALIFY previous_week_no IS NOT NULL
),
changes AS (
    SELECT
        p.week_no, p.column_name, val, x,
        count(*) FILTER (c.week_no = p.week_no) / max(n)
            - count(*) FILTER (c.week_no < p.week_no) / max(n_previous) AS change
    FROM pairs AS p
    JOIN cells AS c ON c.column_name = p.column_name AND c.week_no IN (p.week_no, previous_week_no)
    WHERE n > 0 AND n_previous > 0 AND (val IS NOT NULL OR x IS NOT NULL)
    GROUP BY p.week_no, p.column_name, val, x
),
distances AS (
    SELECT week_no, column_name, if(count(x) > 0, max(abs(gap)), sum(abs(change)) / 2) AS distance
    FROM (
        SELECT *, sum(change) OVER (PARTITION BY week_no, column_name ORDER BY x) AS gap
        FROM changes
    )
    GROUP BY week_no, column_name
)
SELECT * FROM pairs LEFT JOIN distances USING (week_no, column_name)
