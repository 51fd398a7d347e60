WITH {parsed_changes},
delays AS (
    SELECT unnest([0, 60, 600, 3600, 86400]) AS delay_seconds, (3600 + delay_seconds::BIGINT) * 1000000 AS deadline
),
groups AS (
    SELECT min(arrived) - hour AS earliest, arg_max(arrived, sent) - hour AS winner FROM records GROUP BY hour, id_key
)
SELECT delay_seconds,
    (SELECT count(*) FROM deliveries WHERE arrived - published + published % 3600000000 >= deadline) AS late_messages,
    (SELECT count(*) FROM records WHERE arrived - hour >= deadline) AS late_records,
    (SELECT count(*) FROM groups WHERE earliest >= deadline) AS lost_groups,
    (SELECT count(*) FROM groups WHERE earliest < deadline AND winner >= deadline) AS stale_groups
FROM delays
