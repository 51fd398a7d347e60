WITH {parsed_changes}
SELECT message_id, pos, id, status, strftime(make_timestamp(published), '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
    list_contains(keys, 'publish_time') AS had_own_time,
    len(list_distinct(list_append(keys, 'publish_time'))) AS key_count
FROM (SELECT *, unnest(range(copies)) FROM records)
