-- The archive's lines that are one JSON object whose id and stamp are strings.
line_objects AS (
    SELECT *, {keys_and_members}, members[list_position(keys, 'publish_time')] AS stamp
    FROM (SELECT *, {strict_json} AS record FROM (SELECT *, line_text AS text FROM archive_lines))
    WHERE json_type(record) = 'OBJECT'
),
usable_lines AS (
    SELECT *, stamp ->> '$' AS publish_time FROM line_objects WHERE id IS NOT NULL AND json_type(stamp) = 'VARCHAR'
)
