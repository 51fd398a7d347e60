WITH {chat_versions},
latest AS (
    SELECT *, bool_or(sent IS NULL) OVER (PARTITION BY id) AS was_stored
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY publish_time DESC, sent DESC NULLS LAST, is_deleted DESC, status DESC NULLS LAST
    ) = 1
)
SELECT id, publish_time, status,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN sent IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
FROM latest
WHERE NOT is_deleted
