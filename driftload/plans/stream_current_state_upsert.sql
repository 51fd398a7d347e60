WITH {parsed_cases}
SELECT id, message_id, strftime(make_timestamp(epoch_us(publish_time)), '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
    status, subject, amount
FROM cases
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cases.publish_time DESC, message_id DESC) = 1
