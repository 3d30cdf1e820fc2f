SELECT transport, cipher, agent, column_name, if(isfinite(number), number + 0, NULL) AS x
FROM (
    SELECT
        transport, cipher, agent,
        unnest([
            'packet_bytes', 'login_tries', 'failed_tries', 'duration_s', 'reputation',
            'opened_epoch', 'sensor_build', 'flagged'
        ]) AS column_name,
        unnest([
            packet_bytes, login_tries, failed_tries, duration_s, reputation,
            opened_epoch, sensor_build, flagged
        ]::DOUBLE[]) AS number
    FROM net_sessions
)
