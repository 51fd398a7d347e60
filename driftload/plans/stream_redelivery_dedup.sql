SELECT DISTINCT message_id, strftime(make_timestamp(epoch_us(publish_time)), '%Y-%m-%d %H:%M:%S.%f') AS publish_time,
    sha256(data) AS data_sha256, coalesce(cardinality(attributes), 0)::BIGINT AS attribute_count
FROM case_messages
