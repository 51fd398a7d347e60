WITH {parsed_changes}
SELECT message_id, pos, strftime(day, '%Y-%m-%dT00:00:00Z') AS window_start,
    strftime(day + 1, '%Y-%m-%dT00:00:00Z') AS window_end,
    row_number() OVER (PARTITION BY day ORDER BY published, message_id, pos) AS seq,
    count(*) OVER (PARTITION BY day) AS batch_size
FROM (SELECT *, make_timestamp(published)::DATE AS day FROM records)
