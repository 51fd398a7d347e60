WITH {chat_versions},
beginnings AS (
    SELECT id, status, publish_time, row_number() OVER history AS place
    FROM (SELECT DISTINCT id, status, publish_time, sent FROM versions)
    WINDOW history AS (PARTITION BY id ORDER BY publish_time, sent NULLS FIRST, status NULLS FIRST)
    QUALIFY place = 1 OR lag(status) OVER history IS DISTINCT FROM status
)
SELECT id, row_number() OVER periods AS period_no, status, publish_time AS valid_from,
    lead(publish_time) OVER periods AS valid_to
FROM beginnings
WINDOW periods AS (PARTITION BY id ORDER BY place)
