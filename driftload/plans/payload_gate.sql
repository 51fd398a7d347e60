WITH {parsed_changes}
SELECT message_id, verdict, record_count, len(elements) - record_count AS non_object_count,
    octet_length(data) AS byte_count, copies AS deliveries
FROM messages
