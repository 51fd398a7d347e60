WITH {parsed_changes}
SELECT strftime(make_timestamp(start), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(make_timestamp(start + 300000000), '%Y-%m-%dT%H:%M:%SZ') AS window_end,
    sum(copies)::BIGINT AS message_count, sum(copies * record_count)::BIGINT AS record_count,
    sum(if(verdict = 'ok', 0, copies))::BIGINT AS invalid_count,
    sum(copies * coalesce(octet_length(data), 0))::BIGINT AS byte_count
FROM (SELECT *, published - published % 300000000 AS start FROM messages)
WHERE start + 300000000 <= (SELECT max(published) FROM deliveries)
GROUP BY start
