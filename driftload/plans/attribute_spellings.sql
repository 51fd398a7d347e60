SELECT attribute, lower(trim(attribute, ' ')) AS plain_form, count(DISTINCT message_id) AS message_count,
    count(DISTINCT value) AS distinct_values
FROM (
    SELECT message_id, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value
    FROM case_messages
)
GROUP BY attribute
