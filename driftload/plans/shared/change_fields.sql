-- One row per change record and top-level key.
{parsed_changes},
ranked AS (
    SELECT *, sent = max(sent) OVER (PARTITION BY hour, id_key) AS wins FROM records
),
fields AS (
    SELECT hour, id_key, id, sent, wins, key, members[list_position(keys, key)] AS value,
        coalesce(json_type(value), 'NULL') != 'NULL' AS is_filled
    FROM (SELECT *, unnest(list_distinct(keys)) AS key FROM ranked)
    WHERE key != 'publish_time'
)
