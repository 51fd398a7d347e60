WITH {dead_letters}
SELECT feed, message_id, pos, reason, strftime(make_timestamp(published), '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
    sha256(data) AS data_sha256
FROM dead_letters
