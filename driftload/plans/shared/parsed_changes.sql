-- The change feed's distinct messages, their array elements and their records.
deliveries AS (
    SELECT message_id, epoch_us(publish_time) AS published, epoch_us(arrival_time) AS arrived, data, count(*) AS copies
    FROM change_messages
    GROUP BY ALL
),
decoded AS (
    SELECT *, try(decode(data)) AS text FROM deliveries
),
validated AS (
    SELECT *, {strict_json} AS payload FROM decoded
),
messages AS (
    SELECT *,
        CASE
            WHEN text IS NULL THEN 'invalid_utf8'
            WHEN payload IS NULL THEN 'invalid_json'
            WHEN json_type(payload) != 'ARRAY' THEN 'not_array'
            ELSE 'ok'
        END AS verdict,
        CASE WHEN verdict = 'ok' THEN json_extract(payload, '$[*]') ELSE [] END AS elements,
        len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) AS record_count
    FROM validated
),
elements AS (
    SELECT message_id, published, arrived, copies,
        (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS record
    FROM messages
),
opened AS (
    SELECT *, {keys_and_members} FROM elements WHERE json_type(record) = 'OBJECT'
),
records AS (
    SELECT *,
        published - published % 3600000000 AS hour,
        {'published': published, 'message_id': message_id, 'pos': pos} AS sent,
        CASE
            WHEN json_type(id_value) = 'DOUBLE' THEN regexp_replace(id_value::VARCHAR, '\.0$', '')
            ELSE coalesce(id_value::VARCHAR, 'null')
        END AS id_key
    FROM opened
)
