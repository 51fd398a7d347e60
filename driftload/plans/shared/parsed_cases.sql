-- The case feed's deliveries, repeated ones included, and their records.
case_payloads AS (
    SELECT *, {strict_json} AS record FROM (SELECT *, try(decode(data)) AS text FROM case_messages)
),
cases AS (
    SELECT *, {keys_and_members},
        members[list_position(keys, 'subject')] AS subject_value,
        members[list_position(keys, 'amount')] AS amount_value,
        CASE WHEN json_type(subject_value) = 'VARCHAR' THEN subject_value ->> '$' END AS subject,
        CASE WHEN regexp_matches(amount_value, '^-?[0-9]') THEN amount_value::VARCHAR::DOUBLE END AS amount
    FROM case_payloads
    WHERE json_type(record) = 'OBJECT'
)
