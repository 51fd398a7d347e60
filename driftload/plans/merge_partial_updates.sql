WITH {change_fields},
last_values AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS text,
        CASE WHEN regexp_matches(value, '^-?[0-9]') THEN value::VARCHAR::DOUBLE END AS number
    FROM fields
    WHERE is_filled AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour, id, key ORDER BY sent DESC) = 1
)
SELECT strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, id,
    max(text) FILTER (key = 'status') AS status, max(text) FILTER (key = 'owner_id') AS owner_id,
    max(number) FILTER (key = 'response_avg') AS response_avg,
    count(*) AS filled_keys, count(*) FILTER (NOT wins) AS inherited_keys
FROM last_values
GROUP BY hour, id
