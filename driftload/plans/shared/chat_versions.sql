-- The stored rows and the change records of each chat. Stored rows have a null `sent`.
{parsed_changes},
versions AS (
    SELECT id, strftime(make_timestamp(published), '%Y-%m-%d %H:%M:%S.%f') AS publish_time, sent, status,
        members[list_position(keys, 'is_deleted')]::VARCHAR IS NOT DISTINCT FROM 'true' AS is_deleted
    FROM records
    WHERE id IS NOT NULL
    UNION
    SELECT id, publish_time, NULL, status, is_deleted IS TRUE FROM loaded_chats
)
