WITH {parsed_changes},
dated AS (
    SELECT *, members[list_position(keys, 'modified_at')] ->> '$' AS written,
        CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z') THEN written END AS modified_at
    FROM records
),
winners AS (
    SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY hour, id_key ORDER BY sent DESC) = 1
)
SELECT winners.message_id, winners.pos, strftime(make_timestamp(hour), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    winners.id, winners.modified_at AS kept_modified_at, max(dated.modified_at) AS newest_modified_at,
    count(*) AS newer_records
FROM winners JOIN dated USING (hour, id_key)
WHERE dated.modified_at > winners.modified_at
GROUP BY ALL
