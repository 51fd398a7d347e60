SELECT destination, strftime(make_timestamp(start), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(make_timestamp(start + 900000000), '%Y-%m-%dT%H:%M:%SZ') AS window_end,
    count(*) AS row_count, count(DISTINCT message_id) AS message_count,
    coalesce(sum(strlen(record)), 0)::BIGINT AS record_bytes,
    first(message_id ORDER BY proc_time, message_id) AS first_message_id
FROM (SELECT *, epoch_us(proc_time) - epoch_us(proc_time) % 900000000 AS start FROM failed_rows)
GROUP BY destination, start
