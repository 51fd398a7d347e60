WITH keyed AS (
    SELECT DISTINCT ordering_key, message_id, epoch_us(arrival_time) AS arrived, epoch_us(publish_time) AS published
    FROM change_messages
    WHERE ordering_key != ''
),
setbacks AS (
    SELECT ordering_key, max(published) OVER earlier_arrivals - published AS setback
    FROM keyed
    WINDOW earlier_arrivals AS (
        PARTITION BY ordering_key ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT ordering_key, count(*) AS message_count, count(*) FILTER (setback > 0) AS overtaken_count,
    max(setback) AS max_setback_micros
FROM setbacks
GROUP BY ordering_key
HAVING overtaken_count > 0
