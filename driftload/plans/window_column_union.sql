WITH {change_fields},
winners AS (
    SELECT hour, count(*) AS total FROM ranked WHERE wins GROUP BY hour
),
present AS (
    SELECT hour, key, count(*) FILTER (is_filled) AS filled_rows, count(*) FILTER (NOT is_filled) AS null_rows
    FROM fields
    WHERE wins
    GROUP BY hour, key
    UNION ALL
    SELECT hour, 'publish_time', total, 0 FROM winners
)
SELECT strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, key AS column_name,
    filled_rows, null_rows, total - filled_rows - null_rows AS absent_rows
FROM present JOIN winners USING (hour)
