-- What cannot become a record, in either feed.
{parsed_changes},
{parsed_cases},
dead_letters AS (
    SELECT 'changes' AS feed, message_id, -1 AS pos, verdict AS reason, published, data
    FROM messages
    WHERE verdict != 'ok'
    UNION
    SELECT 'changes', message_id, pos, 'not_object', published, data
    FROM elements JOIN deliveries USING (message_id, published)
    WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT 'cases', message_id, -1,
        CASE WHEN text IS NULL THEN 'invalid_utf8' WHEN record IS NULL THEN 'invalid_json' ELSE 'not_object' END,
        epoch_us(publish_time), data
    FROM case_payloads
    WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
)
