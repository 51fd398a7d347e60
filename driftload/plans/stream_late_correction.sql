WITH {parsed_changes},
steps AS (
    SELECT arrived // 86400000000 AS step,
        max(max(published)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM deliveries
    GROUP BY step
),
step_winners AS (
    SELECT hour, id_key, step, sent, id, hour + 3600000000 <= seen_before AS is_closed
    FROM records JOIN steps ON step = arrived // 86400000000
    QUALIFY row_number() OVER (PARTITION BY hour, id_key, step ORDER BY sent DESC) = 1
),
written AS (
    SELECT * FROM step_winners QUALIFY sent = max(sent) OVER (PARTITION BY hour, id_key ORDER BY step)
)
SELECT sent.message_id, sent.pos, strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, id,
    count(*) FILTER (is_closed) OVER (PARTITION BY hour, id_key) AS corrections
FROM written
QUALIFY row_number() OVER (PARTITION BY hour, id_key ORDER BY sent DESC) = 1
