-- The keys and values of `record`, listed from the end, because the last of two equal keys counts.
list_reverse(json_keys(record)) AS keys, list_reverse(json_extract(record, '$.*')) AS members,
members[list_position(keys, 'Id')] AS id_value,
members[list_position(keys, 'status')] AS status_value,
CASE WHEN json_type(id_value) = 'VARCHAR' THEN id_value ->> '$' END AS id,
CASE WHEN json_type(status_value) = 'VARCHAR' THEN status_value ->> '$' END AS status
