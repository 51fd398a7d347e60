WITH {parsed_changes},
steps AS (
    SELECT arrived // 86400000000 AS step,
        max(max(published)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM deliveries
    GROUP BY step
)
SELECT message_id, pos, strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, id, status
FROM records JOIN steps ON step = arrived // 86400000000
WHERE seen_before IS NULL OR hour + 3600000000 > seen_before
QUALIFY row_number() OVER (PARTITION BY hour, id_key ORDER BY published DESC, message_id DESC, pos DESC) = 1
