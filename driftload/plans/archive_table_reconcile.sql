WITH {parsed_archive},
archived AS (
    SELECT id, publish_time, count(*) AS lines, list_sort(list(DISTINCT [status])) AS statuses
    FROM usable_lines
    GROUP BY id, publish_time
),
loaded AS (
    SELECT id, publish_time, count(*) AS loads, list_sort(list(DISTINCT [status])) AS statuses
    FROM loaded_chats
    GROUP BY id, publish_time
)
SELECT left(publish_time, 13) AS window_hour,
    coalesce(sum(lines), 0)::BIGINT AS archive_rows, coalesce(sum(loads), 0)::BIGINT AS table_rows,
    count(*) FILTER (loads IS NULL) AS only_in_archive, count(*) FILTER (lines IS NULL) AS only_in_table,
    count(*) FILTER (loads > 1) AS doubled_in_table,
    count(*) FILTER (archived.statuses != loaded.statuses) AS status_differs,
    only_in_archive + only_in_table + doubled_in_table + status_differs = 0 AS is_clean
FROM archived FULL JOIN loaded USING (id, publish_time)
GROUP BY window_hour
