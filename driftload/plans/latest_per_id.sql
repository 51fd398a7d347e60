WITH {parsed_changes}
SELECT message_id, pos, strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, id, status,
    strftime(make_timestamp(published), '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
    count(*) OVER (PARTITION BY hour, id_key) AS versions
FROM records
QUALIFY row_number() OVER (PARTITION BY hour, id_key ORDER BY published DESC, message_id DESC, pos DESC) = 1
