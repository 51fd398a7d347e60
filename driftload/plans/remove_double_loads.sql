SELECT id, publish_time, status, count(*) OVER (PARTITION BY id, hour) - 1 AS removed_rows
FROM (SELECT *, left(publish_time, 13) AS hour FROM loaded_chats)
QUALIFY row_number() OVER (PARTITION BY id, hour ORDER BY publish_time DESC, status DESC NULLS LAST) = 1
