WITH {parsed_changes},
sent AS (
    SELECT published - published % 3600000000 AS hour, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
        count(*) FILTER (verdict != 'ok') AS invalid_messages,
        count(*) FILTER (verdict = 'ok' AND len(elements) = 0) AS empty_messages,
        sum(len(elements) - record_count)::BIGINT AS non_object_elements, sum(record_count)::BIGINT AS records
    FROM messages
    GROUP BY ALL
),
kept AS (
    SELECT hour, count(DISTINCT id_key) AS ids FROM records GROUP BY ALL
)
SELECT strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start, sent.* EXCLUDE (hour),
    coalesce(ids, 0) AS kept_records, sent.records - kept_records AS superseded_records
FROM sent LEFT JOIN kept USING (hour)
