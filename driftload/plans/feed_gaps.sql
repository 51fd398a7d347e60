WITH times AS (
    SELECT 'changes' AS feed, epoch_us(publish_time) AS ended FROM change_messages
    UNION
    SELECT 'cases', epoch_us(publish_time) FROM case_messages
),
gaps AS (
    SELECT *, lag(ended) OVER (PARTITION BY feed ORDER BY ended) AS began FROM times
)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY ended - began DESC, began))::INT AS gap_rank,
    strftime(make_timestamp(began), '%Y-%m-%d %H:%M:%S.%f') AS gap_start,
    strftime(make_timestamp(ended), '%Y-%m-%d %H:%M:%S.%f') AS gap_end,
    ended - began AS gap_micros, greatest(ended // 300000000 - began // 300000000 - 1, 0) AS empty_windows
FROM gaps
WHERE began IS NOT NULL
QUALIFY gap_rank <= 20
